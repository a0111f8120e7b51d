SELECT *, ${weight_rank} AS peso_ordem, ${race_rank} AS raca_ordem FROM ${facts}
