WITH wanted AS (SELECT 'lexicon' AS mode, NULL::INT AS width),
{scored_messages}
{verdicts}
