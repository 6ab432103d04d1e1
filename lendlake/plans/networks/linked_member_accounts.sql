-- The groups of accounts connected by a shared name and address.
WITH RECURSIVE addresses AS (
    SELECT member_id, member_address AS address FROM members
    UNION
    SELECT member_id, member_address FROM address_changes
),
traces AS (
    SELECT member_id,
           nullif(regexp_replace(trim(lower(member_name), ' '), ' +', ' ', 'g'), '') AS name,
           nullif(regexp_replace(trim(lower(address), ' '), ' +', ' ', 'g'), '') AS place
    FROM addresses JOIN members USING (member_id)
),
links AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other
    FROM traces a JOIN traces b USING (name, place)
),
reach AS (
    SELECT member_id, member_id AS reached FROM members
    UNION
    SELECT member_id, other FROM reach JOIN links ON one = reached
)
SELECT member_id, min(reached) AS group_id, count(*) AS accounts FROM reach GROUP BY member_id
