-- After the whole stream is read, the live verdicts equal the batch judgement of every wave.
-- uses: wave_outcomes
SELECT * FROM wave_outcomes
