corpus AS (
    SELECT file_path, mailbox_id, modified_at, contents, NULL::BIGINT AS change_id
    FROM mail_files ANTI JOIN file_changes USING (file_path)
    UNION ALL
    SELECT file_path, mailbox_id, changed_at, contents, change_id
    FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_removal
)
