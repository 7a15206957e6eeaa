"""Pattern mining: market basket analysis, account linking and product centrality."""
