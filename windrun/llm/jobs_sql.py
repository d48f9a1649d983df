"""DuckDB reference queries for the text jobs. They are deliberately naive and enumerate every window."""

from windrun.llm.quality_rules import STOP_WORDS

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_TOKENIZED_CTE = f"""worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_CHARACTER}+') AS words FROM documents)"""


def _windows_cte(width: int) -> str:
    return f"""words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {width})"""


REPEATED_PASSAGES = f"""
WITH {_TOKENIZED_CTE}, {_windows_cte(50)},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS gone
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)))
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""

# Each line counts as at least a quarter of a word, so only runs of up to twelve lines need to be enumerated.
DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')),
filled AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY place) AS line_no,
        greatest(len(regexp_extract_all(line, '[\pL\pM\pN]{{1,12}}')), 0.25) AS words
    FROM lines WHERE regexp_matches(line, '{_WORD_CHARACTER}')),
runs AS (
    SELECT doc_id, line_no - back AS first, size, list(hash(line) ORDER BY line_no) AS run
    FROM filled, range(1, 13) AS sizes (size), range(size) AS backs (back)
    GROUP BY doc_id, first, size HAVING count(*) = size AND sum(words) >= 3),
copies AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + size)) AS line_no, true AS copied
    FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1)),
removed AS (
    SELECT doc_id, unnest(range(place, stop)) AS place, true AS gone FROM (
        SELECT doc_id, place, if(lead(copied) OVER down, lead(place) OVER down, place + 1) AS stop
        FROM filled LEFT JOIN copies USING (doc_id, line_no)
        WINDOW down AS (PARTITION BY doc_id ORDER BY place) QUALIFY copied))
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
    if(has_text, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), ''), NULL) AS text
FROM (SELECT doc_id, text IS NOT NULL AS has_text FROM documents)
    LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id, has_text"""

_STOP_WORD_VARIANTS = sorted(
    {form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())}
)
QUALITY_VERDICTS = rf"""
WITH {_TOKENIZED_CTE}, {_windows_cte(8)},
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(place, place + 8) AS r (covered)
    GROUP BY doc_id),
counted AS (
    SELECT *, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD_CHARACTER}')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words
    FROM worded LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 20, 'too_short', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(n_words >= 50 AND 100 * len([word FOR word IN words IF word IN {_STOP_WORD_VARIANTS}]) < 3 * n_words,
            'stop_words', NULL),
        if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
        if(n_words >= 50 AND 10 * len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) > 9 * len(lines),
            'bullet_lines', NULL),
        if(n_words >= 50 AND 10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \r]*$')])
            > 3 * len(lines), 'ellipsis_lines', NULL)) AS failed_rules
    FROM counted)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged"""

# DuckDB has no built-in CRC-32, so the caller must register a `crc32` UDF that accepts a string.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_CHARACTER}+'), ' end')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', largest, NULL) AS refers_to
FROM payloads"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS units, len(units) AS n,
        [('0x' || substr(sha256('7:' || doc_id), 8 * part + 1, 8))::BIGINT FOR part IN range(4)] AS draws
    FROM documents),
cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
             WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
parts AS (
    SELECT *, coalesce(array_to_string(units[:low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:], ''), '') AS suffix
    FROM cut)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                     ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM parts"""


def _assign_clusters_cte(step: int) -> str:
    return f"""assigned_{step} AS (
    SELECT vec_id, cluster, sum((value - centre) * (value - centre))::BIGINT AS distance
    FROM components JOIN centroids_{step} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _update_centroids_cte(step: int) -> str:
    return f"""{_assign_clusters_cte(step)},
centroids_{step + 1} AS (
    SELECT cluster, place, coalesce(mean, centre) AS centre
    FROM centroids_{step} LEFT JOIN (
        SELECT cluster, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM assigned_{step} JOIN components USING (vec_id) GROUP BY cluster, place) USING (cluster, place))"""


EMBEDDING_CLUSTERS = f"""
WITH vectors AS (FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM vectors),
centroids_0 AS (
    SELECT cluster, place, value AS centre
    FROM (SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster FROM vectors)
    JOIN components USING (vec_id) WHERE cluster < 16),
{", ".join(map(_update_centroids_cte, range(3)))}, {_assign_clusters_cte(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_3 GROUP BY cluster)
    USING (cluster)"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_CHARACTER}+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM lowered)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT own.doc_id, other.doc_id AS partner FROM sized AS own JOIN sized AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 85 * (own.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(member) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS all_turns,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS targets
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256, length(targets) AS loss_chars,
    sha256(targets) AS loss_sha256
FROM joined"""
