-- uses: history_names
SELECT rec_territory, if(key = '', rec_territory, '#' || key) AS hashtag, iso2, country_name,
    coalesce(chr(127397 + ascii(iso2[1])) || chr(127397 + ascii(iso2[2])), '') AS flag, n_sheets
FROM history_names
LEFT JOIN country_aliases ON name_key = key
