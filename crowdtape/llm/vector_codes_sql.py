"""DuckDB SQL reference implementation of `vector_codes` that computes every distance in every round."""


def _assignment_sql(number: int) -> str:
    """Build the CTE that assigns each subvector to its nearest centroid after `number` training rounds."""
    return f"""
assigned_{number} AS (
    SELECT DISTINCT ON (vec_id, part) vec_id, label, part, point, code,
           list_sum(list_transform(point, lambda x, place: (x - entry[place]) * (x - entry[place]))) AS distance
    FROM parts JOIN codebooks_{number} USING (part) ORDER BY distance, code)"""


def _codebook_update_sql(number: int) -> str:
    return f"""
codebooks_{number + 1} AS (
    SELECT part, code, coalesce(mean, entry) AS entry
    FROM codebooks_{number} LEFT JOIN (
        SELECT part, code, list((total - (total % size + size) % size) // size ORDER BY place)::BIGINT[] AS mean
        FROM (SELECT part, code, place, sum(x) AS total, count(*) AS size
              FROM (SELECT *, unnest(point) AS x, generate_subscripts(point, 1) AS place FROM assigned_{number})
              GROUP BY ALL)
        GROUP BY ALL) USING (part, code))"""


COMPRESSED_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, label, len(embedding) // 4 AS width, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS whole
    FROM embeddings WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
parts AS (
    SELECT vec_id, label, part, whole[part * width + 1:(part + 1) * width] AS point
    FROM (SELECT *, unnest(range(4)) AS part FROM vectors)),
codebooks_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS code, point AS entry
    FROM parts QUALIFY code < 256),
{",".join(step(number) for number in range(4) for step in (_assignment_sql, _codebook_update_sql))},
{_assignment_sql(4)},
coded AS (
    SELECT vec_id, label, string_agg(printf('%02x', code), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned_4 GROUP BY ALL)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(entry, ','), ',' ORDER BY part, code)) FROM codebooks_4)
           AS codebooks_sha256
FROM coded"""
