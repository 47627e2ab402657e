-- Needs `lines`. Each line's list of terms, and one row per distinct term of each line.
line_terms AS (
    SELECT * EXCLUDE (text), [
        piece
        FOR piece IN regexp_split_to_array(
            lower(coalesce(text, '')), '[ \t\n\r\f\x0B*$&#/"'',.:;?!\[\](){}<>~\-_]+'
        )
        IF regexp_matches(piece, '^[a-z]')
    ] AS term_list
    FROM lines
),
terms AS (
    SELECT * EXCLUDE (term_list), unnest(list_distinct(term_list)) AS term FROM line_terms
)
