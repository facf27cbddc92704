"""DuckDB SQL stating the business table queries' results."""

CLIENT_LOOKUP_SQL = """
SELECT id, nom, prenom, email, created_at FROM client_accounts
"""

PAYMENTS_BY_STATUS_SQL = """
SELECT statut, count(*)::BIGINT AS payments, sum(montant)::DECIMAL(20, 2) AS total,
       round(sum(montant) / count(*), 2)::DECIMAL(14, 2) AS average
FROM paiements GROUP BY statut
"""

CONTRACT_VALUE_BY_TYPE_SQL = """
SELECT type_contrat, count(*)::BIGINT AS contracts, sum(valeur)::DECIMAL(22, 2) AS total,
       round(sum(valeur) / count(*), 2)::DECIMAL(16, 2) AS average
FROM contrats GROUP BY type_contrat
"""

STAFF_BY_DEPARTMENT_SQL = """
SELECT departement, count(*)::BIGINT AS employees, sum(salaire)::DECIMAL(20, 2) AS total_salary,
       round(sum(salaire) / count(*), 2)::DECIMAL(14, 2) AS average_salary
FROM employes GROUP BY departement
"""

TABLE_SIZES_SQL = """
SELECT 'clients' AS table_name, count(*)::BIGINT AS rows FROM client_accounts
UNION ALL SELECT 'paiements', count(*)::BIGINT FROM paiements
UNION ALL SELECT 'contrats', count(*)::BIGINT FROM contrats
UNION ALL SELECT 'employes', count(*)::BIGINT FROM employes
"""

MONTHLY_NEW_CLIENTS_SQL = """
SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS clients
FROM client_accounts GROUP BY ALL
"""

PAGE_PAYMENTS_SQL = """
SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id ASC NULLS LAST))::BIGINT AS position,
       id, client_id, montant, devise, statut, created_at
FROM paiements
ORDER BY created_at DESC NULLS LAST, id ASC NULLS LAST
LIMIT 50
"""

# The bulk load as a walk over the imports in load order, carrying the taken client numbers and emails.
CLIENT_BULK_LOAD_JOB_SQL = """
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, numero_client NULLS LAST, email NULLS LAST) AS rn
    FROM client_imports
),
walk(rn, numbers, emails, loaded) AS (
    SELECT 0::BIGINT,
           (SELECT coalesce(list(numero_client) FILTER (WHERE numero_client IS NOT NULL), []) FROM client_accounts),
           (SELECT coalesce(list(email) FILTER (WHERE email IS NOT NULL), []) FROM client_accounts),
           []::BIGINT[]
    UNION ALL
    SELECT o.rn,
           CASE WHEN o.ok THEN list_append(w.numbers, o.numero_client) ELSE w.numbers END,
           CASE WHEN o.ok AND o.email IS NOT NULL THEN list_append(w.emails, o.email) ELSE w.emails END,
           CASE WHEN o.ok THEN list_append(w.loaded, o.rn) ELSE w.loaded END
    FROM walk w
    JOIN ordered o0 ON o0.rn = w.rn + 1
    CROSS JOIN LATERAL (
        SELECT o0.rn, o0.numero_client, o0.email,
               NOT list_contains(w.numbers, o0.numero_client)
               AND (o0.email IS NULL OR NOT list_contains(w.emails, o0.email)) AS ok
    ) o
),
final AS (SELECT loaded FROM walk ORDER BY rn DESC LIMIT 1),
picked AS (SELECT unnest(loaded) AS rn FROM final)
SELECT ((SELECT coalesce(max(id), 0) FROM client_accounts) + row_number() OVER (ORDER BY o.rn))::BIGINT AS id,
       nom, prenom, email, telephone, adresse, date_naissance, numero_client, created_at
FROM ordered o JOIN picked USING (rn)
"""
