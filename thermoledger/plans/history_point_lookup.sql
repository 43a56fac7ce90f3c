WITH
    questions AS (
        SELECT lookup_id, name AS city, make_timestamp(epoch_us(asked_for)) AS asked_for
        FROM history_lookups
        LEFT JOIN ({{normalised_names}}) ON spelling = history_lookups.city
    )
SELECT lookup_id, questions.city, asked_for, id, "timestamp", celsius, fahrenheit
FROM questions
LEFT JOIN ({{utc_history}}) AS reading ON reading.city = questions.city AND "timestamp" <= asked_for
QUALIFY row_number() OVER (
    PARTITION BY lookup_id
    ORDER BY "timestamp" DESC, celsius DESC NULLS LAST, fahrenheit DESC NULLS LAST, id DESC
) = 1
