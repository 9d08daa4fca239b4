-- The labelled intervals that name a class.
SELECT label_id, user_id, start_ms, end_ms, activity AS label
FROM activity_labels
WHERE activity IN ('SITTING', 'WALKING', 'WALKING_UP', 'WALKING_DOWN')
