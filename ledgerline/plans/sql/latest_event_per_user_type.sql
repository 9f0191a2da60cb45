-- Newest event per user and event type.
SELECT user_id, event_type, event_id, ts, value
FROM events
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, event_type
                           ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, value DESC NULLS LAST) = 1
