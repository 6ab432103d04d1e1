-- Every address of every member, with the period in which it held.
WITH counted AS (
    SELECT member_id, member_address[:60] AS address, changed_at AS valid_from
    FROM address_changes SEMI JOIN members USING (member_id)
    WHERE coalesce(length(rtrim(member_address, ' ')), 0) <= 60
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_seq DESC) = 1
),
timeline AS (FROM counted UNION ALL SELECT member_id, member_address, NULL FROM members),
starts AS (
    SELECT * FROM timeline
    QUALIFY valid_from IS NULL OR address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
)
SELECT member_id, (row_number() OVER in_order)::INTEGER AS version_no, address AS member_address,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
