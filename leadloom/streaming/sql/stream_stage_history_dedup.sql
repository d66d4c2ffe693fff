-- uses: stage_history_rebuild
SELECT * FROM stage_history_rebuild
