-- The trusted step trainer readings without repeats.
-- uses: step_trainer_trusted
SELECT DISTINCT * FROM step_trainer_trusted
