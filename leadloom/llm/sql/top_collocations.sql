WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
                 )) AS piece
          FROM documents)
), frequent AS (
    SELECT lang, array_to_string(words[place : place + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, unnest(range(1, 6)) AS size FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces))
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 100
), stretches AS (
    SELECT *, array_to_string(string_split(phrase, ' ')[first_word : last_word], ' ') AS stretch
    FROM (SELECT *, unnest(range(first_word, size + 1)) AS last_word
          FROM (SELECT *, unnest(range(1, size + 1)) AS first_word FROM frequent))
    WHERE last_word - first_word + 1 < size
), scored AS (
    SELECT head.lang, head.phrase, head.f AS a, one.f AS l, other.f AS r, n,
           CAST(1000 * CAST(a AS HUGEINT) * n // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM stretches head
    JOIN stretches tail ON (head.lang, head.phrase, head.last_word + 1) = (tail.lang, tail.phrase, tail.first_word)
    JOIN frequent one ON one.lang = head.lang AND one.phrase = head.stretch
    JOIN frequent other ON other.lang = head.lang AND other.phrase = tail.stretch
    JOIN (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang) sizes ON sizes.lang = head.lang
    WHERE head.first_word = 1 AND tail.last_word = tail.size
    QUALIFY row_number() OVER (PARTITION BY head.lang, head.phrase ORDER BY score, head.last_word) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored
WHERE NOT EXISTS (FROM stretches WHERE stretches.lang = scored.lang AND stretch = scored.phrase AND f >= a)
QUALIFY rank <= 2000
