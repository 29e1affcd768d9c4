-- A monitor stopped and restarted emits every wave's batch verdict exactly once.
-- uses: wave_outcomes
SELECT * FROM wave_outcomes
