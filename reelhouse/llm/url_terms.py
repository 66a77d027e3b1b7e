"""URL blocklist terms for adult, gambling, counterfeit and predatory lending sites.

Terms match whole words only, so plurals, inflections and concatenated forms are listed explicitly.
"""

from __future__ import annotations

from itertools import product

_UNAMBIGUOUS = """
    blowjob blowjobs camgirl camgirls cialis cumshot cumshots gangbang gangbangs hentai kamagra levitra porn porno
    pornos pornstar pornstars viagra xxx
""".split()
_GAMBLING = """
    baccarat bet bets betting bettor bettors bingo blackjack bookie bookies bookmaker bookmakers casino casinos craps
    gamble gambler gamblers gambles gambling holdem jackpot jackpots keno lotteries lottery lotto parlay parlays poker
    pokies roulette slots sportsbook sportsbooks wager wagering wagers
""".split()
_ADULT = """
    adult bdsm bondage boobs erotic erotica escort escorts fetish fetishes hookup hookups horny kinky milf milfs naked
    nsfw nude nudes nudity orgies orgy sex sexy stripper strippers striptease swinger swingers threesome topless
""".split()
_COMMERCIAL_SPAM = """
    cheap cheapest knockoff knockoffs loans payday pharmacies pharmacy pills replica replicas sildenafil steroids
    tadalafil tramadol valium xanax
""".split()
_AMBIGUOUS = """
    adults babes bonus bonuses buy cam cams dating free loan odds payout payouts pill prize prizes slot spins webcam
    webcams win winner winners winning winnings wins
""".split()

# A topic term adjacent to one of its promotional modifiers, in either order, indicates an advertisement.
_TOPIC_MODIFIERS = {
    "bet bets betting bingo blackjack casino casinos gambling jackpot lotto poker pokies roulette": (
        "bonus bonuses free payout payouts spins win winnings"
    ),
    "milf milfs nude nudes sex": "cam cams free webcam webcams",
}
_PHRASES = [
    phrase
    for topics, modifiers in _TOPIC_MODIFIERS.items()
    for pair in product(topics.split(), modifiers.split())
    for phrase in (pair, pair[::-1])
]
_COMPOUND_TERMS = [
    *_PHRASES,
    *product(["online"], _GAMBLING),
    *product(_GAMBLING, ["online"]),
]

# One strict term is enough to block a page.
STRICT_TERMS = tuple(sorted({*_UNAMBIGUOUS, *map("".join, _COMPOUND_TERMS)}))
# Soft terms also occur on harmless sites, so blocking takes a total weight of 2. Ambiguous words weigh 0.5, and a
# phrase match adds the 0.5 that its two words need to reach the threshold.
SOFT_TERMS = {
    **dict.fromkeys([*_GAMBLING, *_ADULT, *_COMMERCIAL_SPAM], 1.0),
    **dict.fromkeys(
        [
            *_AMBIGUOUS,
            *(separator.join(phrase) for phrase in _PHRASES for separator in "-_+ "),
        ],
        0.5,
    ),
}
