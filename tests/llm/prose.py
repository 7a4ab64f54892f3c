"""Synthetic text generation in three languages."""

import random

SYLLABLES = {
    "de": "sch ung keit ein ver ge lich ü ä zu der nicht".split(),
    "en": "the ing th wh and ly of ea ed with that ow".split(),
    "fr": "eau oi é è que aux le ç eux des pour ê".split(),
}


def generate_text(seed: int, num_words: int = 60, language: str = "en") -> str:
    """Generate seeded random text whose words each contain one to three syllables of the given language."""
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
