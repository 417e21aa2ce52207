"""DuckDB SQL equivalents of the diff queries, matching every name against every source file in its repository."""

SPACE = r"[\t-\r\x{85}\p{Z}]"

DIFF_CTES = rf"""
texts AS (
    SELECT * FROM (SELECT repo, kind, file_path, try(decode(file_bytes)) AS file_text FROM repo_files)
    WHERE file_text IS NOT NULL),
sources AS (SELECT *, split_part(file_path, '/', -1) AS base_name FROM texts WHERE kind = 'source'),
diff_lines AS (
    SELECT repo, file_path AS diff_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(regexp_replace(file_text, '\n\z', ''), chr(10)) AS lines
          FROM texts WHERE kind = 'diff')),
numbered AS (
    SELECT *, (count(*) FILTER (starts_with(line, 'diff --git '))
               OVER (PARTITION BY repo, diff_path ORDER BY line_no))::INT AS section_no
    FROM diff_lines),
located AS (
    SELECT *, min(line_no) FILTER (starts_with(line, '+++ b/')) OVER (PARTITION BY repo, diff_path, section_no)
                  AS path_line
    FROM numbered WHERE section_no > 0),
changes AS (
    SELECT repo, diff_path, section_no, max(line[7:]) FILTER (line_no = path_line) AS changed_path,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (line_no > path_line), '') AS chunk,
           split_part(changed_path, '/', -1) AS base_name
    FROM located WHERE path_line IS NOT NULL
    GROUP BY 1, 2, 3 HAVING NOT bool_or(contains(line, 'Binary files'))),
chunks AS (
    SELECT c.*, s.file_text AS source_text
    FROM changes c LEFT JOIN sources s ON s.repo = c.repo AND s.file_path = c.changed_path),
referrers AS (
    SELECT n.repo, n.base_name, count(s.file_path) AS n_referrers, max(s.file_path) AS referrer_path
    FROM (SELECT DISTINCT repo, base_name FROM changes) n
    LEFT JOIN sources s ON s.repo = n.repo AND contains(s.file_text, n.base_name)
    GROUP BY 1, 2),
stripped AS (
    SELECT repo, file_path, regexp_replace(coalesce(array_to_string(list_filter(
        string_split(file_text, chr(10)),
        lambda line: NOT (regexp_full_match(line, '{SPACE}*') OR starts_with(line, '//')
                          OR regexp_matches(line, '^{SPACE}*\\n'))), chr(10)), ''), '<!--.*?-->', '', 'gs') AS rest
    FROM sources),
contexts AS (SELECT repo, file_path, left(rest, 7000) AS context, length(rest) > 7000 AS was_cut FROM stripped),
prompts AS (
    SELECT c.*, referrer_path, concat_ws(chr(10), 'Write a unit test for this change:', chunk, 'Changed file:',
                                         source_text, 'Referenced in:', context) AS prompt
    FROM chunks c JOIN referrers USING (repo, base_name)
    JOIN contexts x ON x.repo = c.repo AND x.file_path = referrer_path
    WHERE source_text IS NOT NULL AND context != '')"""

REPO_TEXT_FILES = f"""
WITH {DIFF_CTES}
SELECT repo, file_path, base_name, split_part(base_name, '.', 1) AS stem, length(file_text) AS n_chars, file_text
FROM sources"""

REPO_FILE_SUMMARY = """
SELECT repo, kind, count(*) AS n_files, sum(octet_length(file_bytes))::BIGINT AS n_bytes,
       count(*) - count(try(decode(file_bytes))) AS n_skipped
FROM repo_files GROUP BY 1, 2"""

CLEAN_CONTEXTS = f"WITH {DIFF_CTES} SELECT * FROM contexts"

DIFF_CHUNKS = f"WITH {DIFF_CTES} SELECT * EXCLUDE (base_name) FROM chunks"

DIFF_REFERRING_FILES = f"WITH {DIFF_CTES} SELECT * FROM referrers"

DIFF_PROMPTS = f"""
WITH {DIFF_CTES}
SELECT repo, diff_path, section_no, changed_path, referrer_path, chunk, prompt FROM prompts"""

DIFF_TRANSITIVE_REFERRERS = f"""
WITH RECURSIVE {DIFF_CTES},
mentions AS MATERIALIZED (
    SELECT n.repo, n.base_name, s.file_path
    FROM (SELECT repo, base_name FROM changes UNION SELECT repo, base_name FROM sources) n
    JOIN sources s ON s.repo = n.repo AND contains(s.file_text, n.base_name)),
reached(repo, diff_path, file_path, hops) USING KEY (repo, diff_path, file_path) AS (
    SELECT DISTINCT repo, diff_path, changed_path, 0 FROM changes
    UNION ALL
    SELECT DISTINCT r.repo, r.diff_path, m.file_path, r.hops + 1
    FROM reached r JOIN mentions m ON m.repo = r.repo AND m.base_name = split_part(r.file_path, '/', -1)
    ANTI JOIN recurring.reached seen
        ON seen.repo = r.repo AND seen.diff_path = r.diff_path AND seen.file_path = m.file_path)
SELECT * FROM reached"""

DIFF_TEST_REPORT = f"""
WITH {DIFF_CTES},
calls AS (
    SELECT *, (length(prompt) + 37 * pass_no) % 200 AS n, CASE WHEN n < 190 THEN right(prompt, n) END AS reply
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS pass_no FROM prompts)),
entries AS (
    SELECT *, coalesce(reply, '') = '' AS no_result, repeat('=', 80) AS rule,
           concat_ws(chr(10), base_name, chunk, rule, if(no_result, 'No result', reply), rule, rule, '') AS entry
    FROM calls WHERE no_result OR length(reply) >= 100)
SELECT repo, diff_path, pass_no, count(entry) AS n_entries, count(*) FILTER (no_result) AS n_no_result,
       coalesce(string_agg(entry, '' ORDER BY section_no), '') AS report
FROM (SELECT repo, file_path AS diff_path, unnest([1, 2, 3, 4, 5]) AS pass_no FROM repo_files WHERE kind = 'diff')
LEFT JOIN entries USING (repo, diff_path, pass_no) GROUP BY 1, 2, 3"""
