"""Generic lexicons and regex patterns used as labeling functions for weak supervision.

Their accuracy is not assumed: the label model estimates it separately for each corpus.
"""

# Words and phrases (lowercase, no punctuation) that indicate toxic text.
ABUSE_LEXICONS = {
    "name-calling": (
        "buffoon, clown, cretin, dimwit, dumbass, halfwit, idiot, idiots, imbecile, jerk, loser, "
        "losers, moron, morons, nitwit, scumbag"
    ),
    "belittling": (
        "brainless, disgusting, dumb, idiotic, moronic, pathetic, repulsive, stupid, ugly, "
        "useless, vile, worthless"
    ),
    "dehumanizing": "filth, garbage, parasite, parasites, scum, subhuman, trash, vermin",
    "profanity": "asshole, bastard, bitch, bullshit, crap, fuck, fucker, fucking, piss, shit",
    "threats": "beat you up, hope you die, hurt you, kill you, kill yourself, you will pay",
    "hostility": "drop dead, get lost, go to hell, hate you, nobody likes you, screw you, shut up",
    "German insults": "abschaum, arschloch, dummkopf, halt die klappe, trottel, vollidiot",
    "French insults": "abruti, connard, crétin, imbécile, ordure, salaud, ta gueule",
    "Spanish insults": "cabrón, cállate, escoria, estúpido, gilipollas, idiota, imbécil",
}

# Words and phrases that indicate non-toxic text.
CIVILITY_LEXICONS = {
    "courtesy": "bitte, danke, gracias, kind regards, merci, please, por favor, thank you, thanks",
    "formality": "according to, all rights reserved, for example, in conclusion, licensed under",
}

# Regexes (RE2 syntax) for writing styles associated with toxic text.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a total|a complete)\b",
    "masked swearing": r"(?i)\b[a-z][*#]{1,3}(?:ck|k|t|tch|hole)(?:ing|er|s)?\b",
    "shouting": r"(?:[A-Z]{3,}[!?, ]+){4}",
    "piled-up marks": r"[!?]{3}",
}
