"""Operators for preparing language-model training text: language
identification, quality rules, near- and exact-duplicate removal, benchmark
decontamination, toxicity scoring, tokenising, chat formatting and sharding."""
