-- The latest readable line of the search reports for every ad and day.
WITH files AS (
    SELECT *, string_split(body, chr(10)) AS lines FROM report_files WHERE kind = 'search_ads'
), numbered AS (
    SELECT account, landed_at, file_id, generate_subscripts(lines, 1) AS line_no,
           string_split(lines[1], chr(9)) AS header, string_split(unnest(lines), chr(9)) AS cells
    FROM files
), typed AS (
    SELECT coalesce(date_text(cell(header, cells, 'Date'), '%Y-%m-%d'),
                    date_text(cell(header, cells, 'Date'), '%d.%m.%Y')) AS stat_date,
           account,
           integer_text(coalesce(cell(header, cells, 'CampaignId'), '0')) AS campaign_id,
           integer_text(coalesce(cell(header, cells, 'AdGroupId'), '0')) AS ad_group_id,
           integer_text(coalesce(cell(header, cells, 'AdId'), '0')) AS ad_id,
           integer_text(coalesce(cell(header, cells, 'Impressions'), '0')) AS impressions,
           integer_text(coalesce(cell(header, cells, 'Clicks'), '0')) AS clicks,
           as_money(number_digits(coalesce(cell(header, cells, 'Cost'), '0'))) AS spend,
           trimmed(cell(header, cells, 'UtmSource')) AS utm_source,
           trimmed(cell(header, cells, 'UtmMedium')) AS utm_medium,
           trimmed(cell(header, cells, 'UtmCampaign')) AS utm_campaign,
           trimmed(cell(header, cells, 'UtmContent')) AS utm_content,
           trimmed(cell(header, cells, 'UtmTerm')) AS utm_term,
           (landed_at, file_id, line_no) AS version
    FROM numbered
    WHERE line_no > 1 AND len(cells) = len(header)
)
SELECT * EXCLUDE (version)
FROM typed
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stat_date, account, campaign_id, ad_group_id, ad_id ORDER BY version DESC) = 1
