"""A seed dataset of labelled URLs, for teams that have not yet labelled their own.

The URLs are synthetic: topic words inserted into common host and path templates. Allowed and blocked topics
use the same templates, so only the words distinguish the classes.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from burnish.schema import create_small_dataframe

# Words typical of sites to exclude from training data: gambling, pharmacy spam, adult content,
# advertising and tracking, link farms, and piracy or fraud.
UNWANTED_TOPICS = (
    "casino poker bets betting slots jackpot roulette gambling blackjack lottery",
    "pills viagra cialis steroids noprescription cheapmeds weightloss",
    "adult porn xxx escort camgirls nude erotic hookup",
    "ads adserver track tracker popunder clickbait affiliate banners",
    "spam linkfarm backlinks autoblog spinner doorway",
    "warez keygen torrent phishing payday getrich giveaway",
)
# Words typical of sites to include: news, learning, software, home life, culture and public services.
WANTED_TOPICS = (
    "news daily herald gazette journal times weather politics world local report business sport",
    "university school library science physics history maths course lecture research wiki dictionary",
    "docs developer python linux forum manual source code database network tutorial answers",
    "recipes garden kitchen travel hiking family health cycling crafts repair shop market",
    "museum theatre music books poetry film gallery art language stories archive photos",
    "city council court transport energy water statistics clinic charity community nature climate",
)

_EXAMPLES_PER_WORD = 12
_SUBDOMAINS = ("", "www.", "m.", "blog.", "cdn.")
_DOMAIN_SUFFIXES = ("example.com", "example.net", "example.org", "example", "test")
_DOMAIN_TEMPLATES = (
    "{word}",
    "{word}-{other}",
    "{other}-{word}",
    "{word}{other}",
    "{word}{number}",
)
_PATH_TEMPLATES = (
    "/",
    "/{language}/{number}",
    "/{language}/{number}/",
    "/{number}.html",
    "/{other}/{word}",
    "/index.php",
)
_LANGUAGES = ("en", "de", "fr", "es", "it")
_FILLER_WORDS = (
    "best",
    "top",
    "my",
    "the",
    "online",
    "hub",
    "now",
    "plus",
    "zone",
    "central",
)


def generate_seed_urls(spark: SparkSession) -> DataFrame:
    """Generate a deterministic dataset of about 1,400 (url, blocked) rows."""
    rng, rows = random.Random(0), []
    for blocked, topics in ((True, UNWANTED_TOPICS), (False, WANTED_TOPICS)):
        for word in " ".join(topics).split() * _EXAMPLES_PER_WORD:
            origin_template = f"https://{rng.choice(_SUBDOMAINS)}{rng.choice(_DOMAIN_TEMPLATES)}.{rng.choice(_DOMAIN_SUFFIXES)}"
            fields = {
                "word": word,
                "other": rng.choice(_FILLER_WORDS),
                "language": rng.choice(_LANGUAGES),
            }
            rows.append(
                (
                    (origin_template + rng.choice(_PATH_TEMPLATES)).format(
                        number=rng.randrange(1000), **fields
                    ),
                    blocked,
                )
            )
    return create_small_dataframe(spark, rows, "url string, blocked boolean")
