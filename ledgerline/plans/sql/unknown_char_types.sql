-- Account versions whose type is not exactly Cyrillic А or П, with code points.
SELECT account_rk, data_actual_date, char_type,
       array_to_string(list_transform(string_split(char_type, ''),
           lambda c: 'U+' || lpad(upper(to_hex(unicode(c))), 4, '0')), ' ') AS code_points
FROM md_account_d
WHERE char_type NOT IN ('А', 'П')
