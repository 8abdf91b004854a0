WITH newest AS (
    SELECT DISTINCT * FROM check_headers
    QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY sync_id DESC) = 1
), present AS (
    SELECT *, greatest(coalesce(guests, 0), 0) AS g FROM newest WHERE closed_at > opened_at
), full_at AS (
    -- Presence only rises when a check opens, so every peak begins at an opening.
    SELECT a.service_id, a.business_date, a.opened_at AS moment, count(*) AS checks, sum(b.g) AS guests
    FROM (SELECT DISTINCT service_id, business_date, opened_at FROM present) a
    JOIN present b ON b.service_id = a.service_id AND b.business_date = a.business_date
        AND b.opened_at <= a.opened_at AND b.closed_at > a.opened_at
    GROUP BY ALL
)
SELECT service_id, business_date, max(checks)::BIGINT AS peak_checks, max(guests)::BIGINT AS peak_guests,
    arg_min(moment, {g: -guests, m: moment}) AS peak_at
FROM full_at
GROUP BY service_id, business_date
