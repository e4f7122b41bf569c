corpus AS (FROM mail_files),
{files}
