-- Each school's row of 2023, or else of 2022.
-- uses: yearly_snapshots
SELECT * FROM yearly_snapshots WHERE ano IN (2022, 2023) QUALIFY ano = max(ano) OVER (PARTITION BY escola_id)
