-- The step trainer records without their arrival time.
SELECT * EXCLUDE (landed_at) FROM step_trainer_landing
