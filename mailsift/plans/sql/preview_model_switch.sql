WITH current_verdicts AS (
    WITH wanted AS (SELECT 'signed' AS mode, 10000 AS width),
    {scored_messages}
    {verdicts}
),
candidate_verdicts AS (
    -- The shared definitions read the stop file 'basic', so here 'wide' goes by that name.
    WITH stop_lines AS (SELECT 'basic' AS stop_file, line_text FROM main.stop_lines AS s WHERE s.stop_file = 'wide'),
    wanted AS (SELECT 'unsigned' AS mode, 3000 AS width),
    {scored_messages}
    {verdicts}
)
SELECT message_id, a.verdict AS current_verdict, a.margin AS current_margin,
       b.verdict AS candidate_verdict, b.margin AS candidate_margin
FROM current_verdicts AS a JOIN candidate_verdicts AS b USING (message_id)
WHERE a.verdict != b.verdict
