-- Every word of every distinct review text, raw or supplied, with its place, its sentence and its weight.
WITH texts AS (SELECT review_text AS review FROM raw_school_review UNION SELECT review FROM reviews_sentiment),
sentences AS (
    SELECT review, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS sentence_no
    FROM (SELECT review, regexp_split_to_array(review, '[.!?\n]') AS pieces FROM texts)
),
words AS (
    SELECT review, sentence_no, regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS sentence,
           unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(lower(piece), '\p{L}+') AS words FROM sentences)
)
SELECT * FROM words LEFT JOIN sentiment_lexicon USING (word)
