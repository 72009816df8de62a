-- DuckDB macros that read text, numbers, times and JSON as the functions in this folder do.
-- The .sql file beside each query uses them to state that query's result independently of Spark.

CREATE MACRO trimmed(raw) AS
    regexp_replace(coalesce(raw, ''), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g');

CREATE MACRO folded(raw) AS
    lower(trimmed(raw));

CREATE MACRO integer_text(raw) AS
    TRY_CAST(regexp_extract(trimmed(raw), '^-?\d{1,18}$') AS BIGINT);

CREATE MACRO number_digits(raw) AS
    nullif(regexp_extract(trimmed(raw), '^-?\d{1,12}(\.\d+)?$'), '');

CREATE MACRO as_money(amount) AS
    CAST(amount AS DECIMAL(18, 2));

CREATE MACRO as_count(digits) AS
    CAST(trunc(CAST(digits AS DECIMAL(38, 20))) AS BIGINT);

CREATE MACRO total(figure) AS
    CAST(sum(figure) AS BIGINT);

CREATE MACRO money_total(amount) AS
    as_money(sum(amount));

CREATE MACRO ratio(dividend, divisor) AS
    CAST(dividend AS DOUBLE) / nullif(CAST(divisor AS DOUBLE), 0);

CREATE MACRO date_text(raw, layout) AS
    CASE WHEN strftime(try_strptime(raw, layout), layout) = raw
          AND year(try_strptime(raw, layout)) > 0
         THEN CAST(try_strptime(raw, layout) AS DATE) END;

CREATE MACRO wall_clock(clean, layout) AS
    date_text(left(clean, 10), layout)
        + CAST(coalesce(nullif(substr(clean, 12, 8), ''), '00:00:00') AS TIME);

CREATE MACRO zone_minutes(clean) AS
    CASE WHEN regexp_matches(clean, '[+-]\d\d:\d\d$')
         THEN CAST(substr(clean, -6, 1) || '1' AS INTEGER)
              * (60 * CAST(substr(clean, -5, 2) AS INTEGER) + CAST(right(clean, 2) AS INTEGER))
         ELSE 0 END;

CREATE MACRO time_text(raw) AS
    list_filter(list_transform([trimmed(raw)], lambda t: CASE
        WHEN regexp_full_match(t, '\d{4}-.{5}([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?'
                                  || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
        THEN wall_clock(t, '%Y-%m-%d') + to_minutes(180 - zone_minutes(t))
        WHEN regexp_full_match(t, '.{10}( ([01]\d|2[0-3])(:[0-5]\d){2})?')
        THEN wall_clock(t, '%d.%m.%Y') + to_minutes(180) END),
        lambda moment: year(moment) BETWEEN 1 AND 9999)[1];

CREATE MACRO either(preferred, fallback) AS
    CASE WHEN preferred IS NULL OR CAST(preferred AS VARCHAR) IN ('null', '""', '0', '0.0', 'false')
         THEN fallback ELSE preferred END;

CREATE MACRO json_text(node) AS
    CASE WHEN json_type(node) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
         THEN trimmed(json_extract_string(node, '$')) ELSE '' END;

CREATE MACRO json_digits(node) AS
    CASE WHEN json_type(node) = 'VARCHAR' THEN number_digits(json_extract_string(node, '$'))
         WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(node AS VARCHAR) END;

CREATE MACRO json_integer(node) AS
    CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT') THEN CAST(node AS BIGINT) ELSE 0 END;

CREATE MACRO link_tag(link, parameter) AS
    trimmed(url_decode(regexp_replace(
        replace(replace(
            regexp_extract(
                regexp_extract(split_part(link, '#', 1), '(?s)\?(.*)', 1),
                '(^|&)' || parameter || '=([^&]+)', 2),
            '+', ' '), '%', '%25'),
        '%25([0-9a-fA-F]{2})', '%\1', 'g')));

CREATE MACRO tag_part(tag, place) AS
    lower(regexp_extract(tag, '^([a-zA-Zа-яА-Я-]+)_(0[1-9]|[12]\d|3[01])_(0[1-9]|1[0-2])$', place));

CREATE MACRO cell(names, fields, wanted) AS
    CASE WHEN list_contains(names, wanted)
         THEN coalesce(fields[len(names) + 1 - list_position(list_reverse(names), wanted)], '') END;

CREATE MACRO sheet_digits(raw) AS
    coalesce(number_digits(replace(replace(raw, ' ', ''), ',', '.')), '0');
