"""DuckDB reference SQL for the expected output of the deterministic identity resolution jobs."""

from carestrata.queries.terms_sql import CURRENT_ROWS_CTES, trim_to_null, try_parse_date


def _patient_items_ctes(array_field: str) -> str:
    """Build the ``people`` (current patients) and ``items`` (unnested ``array_field``) CTEs."""
    return f"""{CURRENT_ROWS_CTES},
    people AS (
        SELECT resource_id AS patient_id,
            json_extract(TRY_CAST(resource_json AS JSON), '$.{array_field}[*]') AS elements
        FROM live WHERE resource_type = 'Patient'),
    items AS (
        SELECT patient_id, generate_subscripts(elements, 1) AS place, unnest(elements) AS item
        FROM people)"""


# Traverse links backwards from the surviving records; unreached records are in or lead to a cycle.
PATIENT_LINK_SURVIVORS = f"""
    WITH RECURSIVE {_patient_items_ctes("link")},
    links AS (
        SELECT i.patient_id, arg_min(p.patient_id, place) AS successor
        FROM items i JOIN people p ON (item ->> '$.other.reference') = 'Patient/' || p.patient_id
        WHERE (item ->> '$.type') = 'replaced-by' GROUP BY 1),
    reached AS (
        SELECT patient_id, patient_id AS survivor_id, 0 AS hops
        FROM people ANTI JOIN links USING (patient_id)
        UNION ALL
        SELECT l.patient_id, survivor_id, hops + 1
        FROM reached r JOIN links l ON successor = r.patient_id)
    SELECT patient_id, survivor_id, hops, survivor_id IS NULL AS cyclic
    FROM people LEFT JOIN reached USING (patient_id)"""

PATIENT_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE {_patient_items_ctes("identifier")},
    held AS (
        SELECT DISTINCT patient_id, item ->> '$.system' AS issuer, item ->> '$.value' AS code
        FROM items WHERE issuer <> '' AND code <> ''),
    shared AS (SELECT patient_id, count(*) OVER (PARTITION BY issuer, code) AS holders FROM held),
    edges AS (
        SELECT DISTINCT a.patient_id AS one, b.patient_id AS other
        FROM held a JOIN held b USING (issuer, code)),
    reached AS (
        SELECT patient_id, patient_id AS member FROM people
        UNION SELECT patient_id, other FROM reached JOIN edges ON one = member),
    members AS (SELECT patient_id, min(member) AS cluster_id FROM reached GROUP BY 1),
    clusters AS (
        SELECT cluster_id, count(DISTINCT patient_id) AS cluster_size,
            coalesce(max(holders), 0) AS most_shared
        FROM members LEFT JOIN shared USING (patient_id) GROUP BY 1)
    SELECT patient_id, cluster_id, cluster_size, most_shared
    FROM members JOIN clusters USING (cluster_id)"""

# DuckDB computes edit distance over bytes, so map each pair's characters to single bytes first.
DUPLICATE_PATIENT_CANDIDATES = f"""
    WITH people AS (
        SELECT resource_id, {try_parse_date("birth_date")} AS born,
            lower({trim_to_null("given_name")} || ' ' || {trim_to_null("family_name")}) AS name
        FROM patients),
    pairs AS (
        SELECT a.resource_id AS patient_id, b.resource_id AS other_id, a.born AS birth_date,
            array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS used,
            array_to_string([chr(CAST(code AS INT)) FOR code IN range(1, 128)], '') AS bytes,
            a.name AS one, b.name AS other
        FROM people a JOIN people b ON a.born = b.born AND a.resource_id < b.resource_id)
    SELECT patient_id, other_id, birth_date, CAST(levenshtein(
        translate(one, used, bytes), translate(other, used, bytes)) AS INT) AS distance
    FROM pairs WHERE distance <= 2"""
