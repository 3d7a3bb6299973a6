"""Text preprocessing operators for LLM training. No other thermotide package depends on them."""
