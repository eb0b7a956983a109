"""DuckDB SQL reference implementation of `resampling`."""

import string

_WORDS_SQL = rf"""regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
                                 '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# Bitwise CRC-32, eight steps per byte. 3988292384 is the reversed polynomial.
_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR byte IN regexp_extract_all(hex(word), '..')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295))"""

RESAMPLED_DOCUMENTS_SQL = f"""
WITH uses AS (
    SELECT doc_id, unnest({_WORDS_SQL}) AS word FROM documents UNION ALL SELECT NULL, unnest({_WORDS_SQL}) FROM benchmark),
features AS (FROM uses JOIN (SELECT word, {_CRC32_SQL} % 10000 AS bucket FROM uses GROUP BY word) USING (word)),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count(doc_id)::DOUBLE AS s, count(*) - s AS t FROM features GROUP BY bucket)),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN (FROM features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10)
FROM scored LEFT JOIN drawn USING (doc_id)"""
