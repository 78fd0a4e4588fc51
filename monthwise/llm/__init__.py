"""Operations of a training-data pipeline: text models, tokens, duplicates, extraction and formatting."""
