-- Every social ad with the tags of its link.
SELECT object_id AS ad_id, campaign_id, name AS ad_name, cities,
       link_tag(link_url, 'utm_source') AS utm_source,
       link_tag(link_url, 'utm_medium') AS utm_medium,
       link_tag(link_url, 'utm_campaign') AS utm_campaign,
       link_tag(link_url, 'utm_content') AS utm_content,
       link_tag(link_url, 'utm_term') AS utm_term
FROM ad_objects
WHERE kind = 'ad'
