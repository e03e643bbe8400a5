"""Text file jobs: word counts, log cleaning, phone data usage, ad clicks and packed key-value records."""
