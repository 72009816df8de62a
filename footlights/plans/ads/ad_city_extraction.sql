-- Each ad's city, from the first of five places whose text looks like one.
WITH candidates AS (
    SELECT ad_id, unnest(range(5)) AS place,
           unnest(['utm_term', 'utm_campaign', 'ad_name', 'campaign_name', 'cities']) AS source,
           unnest([utm_term, utm_campaign, ad_name, c.name, a.cities]) AS raw_text
    FROM described_ads a
    LEFT JOIN ad_objects c ON c.kind = 'campaign' AND c.object_id = a.campaign_id
), chosen AS (
    SELECT ad_id, source, regexp_replace(folded(raw_text), '[\s\v\x{85}\p{Z}]+', ' ', 'g') AS guess
    FROM candidates
    WHERE length(guess) >= 2
      AND (regexp_matches(guess, 'город|г [\p{L}\p{N}_]|[а-яё-]+ ?\([а-яё-]+\)')
           OR regexp_full_match(guess, '[а-яё -]+')
              AND guess NOT IN ('реклама', 'продвижение', 'маркетинг', 'продажи', 'акция', 'скидка'))
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY place) = 1
)
SELECT ad_id,
       trimmed(guess.replace('ё', 'е').regexp_replace('-+', '-', 'g')
           .regexp_replace(' ?- ?', '-', 'g').regexp_replace('[^\p{L}\p{N}_ -]', '', 'g')) AS city,
       source
FROM described_ads LEFT JOIN chosen USING (ad_id)
