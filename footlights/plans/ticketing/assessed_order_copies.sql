-- Every fetched copy of an order as a flat sale, with the first reason why it is none.
WITH prepared AS (
    SELECT *,
           coalesce(nullif(payed_at, ''), nullif(created_at, '')) AS paid_text,
           coalesce(event_id, list_filter(
               flatten(list_transform(baskets, lambda b: [b.event_id, b.show_id])),
               lambda id: id IS NOT NULL)[1]) AS sold_event,
           list_transform(
               list_filter(baskets, lambda b: b IS NOT NULL AND b.is_refund IS NOT TRUE
                   AND coalesce(b.status, '') NOT IN ('refund', 'cancelled')
                   AND coalesce(b.cancelled_at, '') = ''),
               lambda b: {'price': b.price, 'quantity': CASE
                   WHEN coalesce(b.quantity, '') = '' OR CAST(number_digits(b.quantity) AS DOUBLE) = 0
                   THEN '1' ELSE b.quantity END}) AS sold
    FROM ticket_orders
)
SELECT copy_id, fetched_at, order_id, client_id, sold_event AS event_id,
       folded(coalesce(nullif(city, ''), list_filter(baskets, lambda b: b.city <> '')[1].city)) AS city,
       coalesce(nullif(trimmed(tracking.source), ''), trimmed(utm.source)) AS utm_source,
       coalesce(nullif(trimmed(tracking.medium), ''), trimmed(utm.medium)) AS utm_medium,
       coalesce(nullif(trimmed(tracking.campaign), ''), trimmed(utm.campaign)) AS utm_campaign,
       coalesce(nullif(trimmed(tracking.content), ''), trimmed(utm.content)) AS utm_content,
       coalesce(nullif(trimmed(tracking.term), ''), trimmed(utm.term)) AS utm_term,
       time_text(paid_text) AS sale_ts,
       coalesce(list_sum(list_transform(sold, lambda l:
           coalesce(integer_text(l.quantity), 1))), 0)::BIGINT AS tickets_sold,
       as_money(coalesce(list_sum(list_transform(sold, lambda l:
           number_digits(l.price)::DECIMAL(19, 7) * number_digits(l.quantity)::DECIMAL(19, 7))), 0))
           AS revenue,
       upper(coalesce(nullif(currency, ''), 'RUB')) AS currency,
       CASE WHEN coalesce(payed, '') NOT IN ('1', 'true') THEN 'not_paid'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN paid_text IS NULL THEN 'no_timestamp'
            WHEN time_text(paid_text) IS NULL THEN 'bad_timestamp'
            WHEN sold_event IS NULL THEN 'no_event' END AS reason
FROM prepared
