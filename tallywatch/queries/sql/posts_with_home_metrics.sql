SELECT post.id AS post_id, post.sheet_id, post.ts, post.rec_territory,
    home.ts AS home_ts, cases, deaths, active
FROM post_daily_data AS post
LEFT JOIN raw_home_data AS home
    ON home.sheet_id = post.sheet_id AND home.rec_territory = post.rec_territory
    AND home.ts <= post.ts
QUALIFY row_number() OVER (PARTITION BY post.id ORDER BY home.ts DESC, home.id DESC) = 1
