"""Training-data operations over document collections: quality rules, deduplication,
scoring, decontamination, tokenisation, language identification, chat formatting and
sharding.  Each module holds one operation; ``queries`` applies them to whole tables."""
