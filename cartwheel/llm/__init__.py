"""Operations of a text-corpus preparation pipeline for language-model training."""
