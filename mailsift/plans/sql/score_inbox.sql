WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
{scored_messages}
{verdicts}
