-- Every account with the least of the accounts that shared addresses connect it to.
WITH RECURSIVE uses AS (
    SELECT DISTINCT {'code': instancecode, 'id': user_id} AS account,
        lower(trim(email, ' ')) AS address
    FROM source_users WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
),
neighbours AS (
    SELECT a.account AS one, b.account AS other
    FROM uses a JOIN uses b USING (address)
    WHERE contains(address, '@') AND address <> 'unknown@post.example'
),
connected(account, other) AS (
    SELECT account, account FROM uses
    UNION
    SELECT c.account, n.other FROM connected c JOIN neighbours n ON n.one = c.other
),
people AS (SELECT account, min(other) AS person, count(*) AS n_accounts FROM connected GROUP BY 1)
SELECT account.code AS instancecode, account.id AS user_id,
    person.code AS person_instancecode, person.id AS person_user_id, n_accounts
FROM people
