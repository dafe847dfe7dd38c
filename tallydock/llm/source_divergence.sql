WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_count, coalesce(own_count, 0) AS own_count
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own_count FROM uses GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, own_count,
           1 + 1000000000::HUGEINT * (own_count + 5) // sum(own_count + 5) OVER (PARTITION BY lang, source) AS own,
           1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER (PARTITION BY lang, source) AS usual
    FROM counts
), distances AS (
    SELECT lang, ours.source, theirs.source AS item, sum(abs(ours.own - theirs.own)) AS value
    FROM shares ours JOIN shares theirs USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, own - usual FROM shares WHERE own_count > 0 AND own > usual
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY items.value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
