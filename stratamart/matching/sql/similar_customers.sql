-- uses: enrich_from_sources
WITH people AS (
    SELECT DISTINCT cst_id, upper(cst_firstname) AS first_name, upper(cst_lastname) AS last_name,
        bdate
    FROM enrich_from_sources
    WHERE cst_firstname <> '' AND cst_lastname <> ''
), namesakes AS (
    SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b,
        string_split(a.first_name, '') AS one, string_split(b.first_name, '') AS other,
        list_distinct(one || other) AS letters
    FROM people a JOIN people b USING (last_name, bdate)
    WHERE a.cst_id < b.cst_id
)
-- levenshtein counts bytes, so each letter of a pair is first given a one-byte stand-in.
SELECT DISTINCT customer_id_a, customer_id_b, name_distance
FROM (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN other], '')
    )::INT AS name_distance
    FROM namesakes
)
WHERE name_distance <= 2
