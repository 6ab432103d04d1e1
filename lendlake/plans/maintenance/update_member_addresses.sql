-- The members with the address of their latest usable change.
WITH latest AS (
    SELECT member_id, change_seq, member_address[:60] AS new_address
    FROM address_changes
    WHERE coalesce(length(rtrim(member_address, ' ')), 0) <= 60
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_seq DESC) = 1
)
SELECT member_id, member_name,
       if(change_seq IS NULL, member_address, new_address) AS member_address, reg_date
FROM members LEFT JOIN latest USING (member_id)
