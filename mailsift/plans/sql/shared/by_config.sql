by_config AS (SELECT config, configs.width, {cells} FROM configs LEFT JOIN predictions USING (config) GROUP BY ALL)
