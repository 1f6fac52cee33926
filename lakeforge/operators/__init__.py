"""DataFrame -> DataFrame transforms: joins, dimension merges, ranking, decoding, enrichment, text, graph."""
