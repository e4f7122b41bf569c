{basic_stop_list},
texts AS (FROM files),
{bags},
docs AS (FROM files SEMI JOIN bags USING (id))
