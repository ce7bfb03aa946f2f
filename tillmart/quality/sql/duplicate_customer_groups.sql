WITH RECURSIVE lowered AS (
    SELECT customer_id AS account, postal_code,
           translate(COLUMNS('^customer_(id|name)$'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS '\1'
    FROM cliente
),
accounts AS (
    SELECT account, postal_code, regexp_replace(id, '[^a-z0-9]', '', 'g') AS spelling,
           regexp_replace(name, '[ \t-\r]', '', 'g') AS person
    FROM lowered
),
links AS (
    SELECT a.account, b.account AS other FROM accounts a JOIN accounts b USING (spelling) WHERE spelling <> ''
    UNION
    SELECT a.account, b.account FROM accounts a JOIN accounts b USING (person, postal_code)
    WHERE person <> '' AND postal_code <> ''
),
reach AS (
    SELECT account AS customer_id, account FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN links USING (account)
)
SELECT customer_id, min(account) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
