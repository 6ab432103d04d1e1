-- The fines that remain after the requested loans without a return are deleted.
WITH deleted AS (
    FROM issued_status
    ANTI JOIN return_status USING (issued_id)
    SEMI JOIN delete_requests ON row_key = issued_id AND table_name = 'issued_status'
)
SELECT * FROM fines ANTI JOIN deleted USING (issued_id)
