-- Needs `lines`. One row per word of each line.
line_words AS (
    SELECT *, [
        lower(piece)
        FOR piece IN regexp_split_to_array(text, '[ \t\n\r\f\\*$&#/"'',.:;?!\[\](){}<>~\-_]+')
        IF regexp_matches(lower(piece), '^[a-z]')
    ] AS word_list
    FROM lines
),
words AS (
    SELECT
        *,
        word[1] AS letter,
        length(word) + len(regexp_extract_all(word, '[\x{10000}-\x{10FFFF}]')) AS utf16_length
    FROM (
        SELECT * EXCLUDE (word_list, text), unnest(word_list) AS word,
            generate_subscripts(word_list, 1)::INTEGER AS word_no
        FROM line_words
    )
)
