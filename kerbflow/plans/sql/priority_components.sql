-- uses: rank_junction_priorities
SELECT junction_name, priority_rank, signal, value, contribution
FROM priority_signals JOIN rank_junction_priorities USING (junction_name)
