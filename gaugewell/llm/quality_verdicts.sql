WITH texts AS (
  SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
    list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM documents),
windows AS (
  SELECT n, unnest(range(1, len(words) - 1)) AS first,
    unnest(list_transform(range(1, len(words) - 1), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS w
  FROM texts),
covered AS (
  SELECT n, count(DISTINCT first + shift) AS n_covered
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, w) > 1), range(3) AS shifts(shift) GROUP BY n),
measured AS (
  SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    (n_words < 50)::BIGINT + 2 * (100 * n_repeat_words > 50 * n_words)::INT + 4 * (10 * n_symbols > n_words)::INT
      + 8 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT + 16 * (100 * n_dup_lines > 30 * len(lines))::INT
      + 32 * (100 * len(regexp_extract_all(whole, '[A-Z]')) > 40 * word_chars)::INT
      + 64 * (100 * len(regexp_extract_all(whole, '[0-9]')) > 25 * word_chars)::INT AS bits
  FROM texts LEFT JOIN covered USING (n))
SELECT * EXCLUDE (bits), bits & (1 + 2 + 4 + 32) = 0 AND bit_count(bits & (8 + 16 + 64)) <= 1 AS kept,
  bits AS failure_bits, 'prose-1' AS policy
FROM measured
