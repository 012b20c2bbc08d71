-- Identities of client registrations, from all linked pairs and every path between them.
WITH RECURSIVE people AS (
    SELECT
        id,
        nullif(ltrim(upper(trim(documento, $white_space)), '0'), '') AS documento,
        nullif(trim(regexp_replace(
            lower(strip_accents(COLUMNS(['nombres', 'apellidos']))),
            '[' || $white_space || ']+', ' ', 'g'
        ), ' '), '') AS '\0'
    FROM clientes
),
links AS (
    SELECT one.id, other.id AS vecino FROM people AS one JOIN people AS other USING (documento)
    UNION
    SELECT one.id, other.id FROM people AS one JOIN people AS other USING (nombres)
    WHERE (one.documento IS NULL OR other.documento IS NULL)
        AND levenshtein(one.apellidos, other.apellidos) <= 1
),
reached AS (
    SELECT id AS cliente_id, id FROM people
    UNION
    SELECT cliente_id, vecino FROM reached JOIN links USING (id)
)
SELECT cliente_id, min(id) AS maestro_id, count(*) AS n_registros,
    count(DISTINCT documento) AS n_documentos
FROM reached
JOIN people USING (id)
GROUP BY cliente_id
