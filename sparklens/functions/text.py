"""Word lists, token patterns and the Porter stemmer used by the text jobs."""

from __future__ import annotations

# The basic English stop-word list used when cleaning comments and reviews.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the and but if or because as until while "
    "of at by for with about against between into through during before after above below to from up down in out "
    "on off over under again further then once here there when where why how all any both each few more most "
    "other some such no nor not only own same so than too very s t can will just don should now"
).split()

# Tokens: maximal runs of two or more Unicode letters, decimal digits or underscores.
WORD_TOKEN = r"[\p{L}\p{Nd}_]{2,}"
# Words for frequency counts: a letter or digit, then letters, digits, underscores or apostrophes.
FREQ_WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}_']+"

# A small sentiment lexicon of our own: word -> valence on a -4..4 scale.
SENTIMENT_LEXICON = {
    "good": 1.9, "great": 3.1, "excellent": 3.2, "amazing": 2.8, "awesome": 3.1, "love": 3.2, "loved": 2.9,
    "loves": 2.7, "like": 1.5, "liked": 1.8, "nice": 1.8, "best": 3.2, "better": 1.9, "happy": 2.7,
    "glad": 2.0, "fantastic": 2.6, "wonderful": 2.7, "perfect": 2.7, "fun": 2.3, "funny": 1.9, "cool": 1.3,
    "beautiful": 2.9, "brilliant": 2.8, "helpful": 1.8, "helped": 1.6, "help": 1.2, "works": 1.0,
    "effective": 2.0, "relief": 2.1, "relieved": 2.0, "recommend": 1.5, "recommended": 1.4, "thanks": 1.9,
    "thank": 1.5, "enjoy": 2.2, "enjoyed": 2.3, "delicious": 2.7, "tasty": 2.2, "fresh": 1.3, "friendly": 2.2,
    "pleasant": 2.3, "satisfied": 1.8, "easy": 1.9, "fine": 0.8, "ok": 0.9, "okay": 0.9, "well": 1.1,
    "improved": 2.1, "improvement": 1.9, "hope": 1.9, "calm": 1.3, "safe": 1.9, "win": 2.8, "wow": 2.8,
    "lol": 1.8, "haha": 2.0, "yes": 1.7, "super": 2.9, "incredible": 2.6, "positive": 2.6, "success": 2.7,
    "bad": -2.5, "worse": -2.1, "worst": -3.1, "terrible": -2.1, "awful": -2.0, "horrible": -2.5,
    "hate": -2.7, "hated": -3.2, "dislike": -1.6, "poor": -2.1, "sad": -2.1, "angry": -2.3, "annoying": -1.7,
    "boring": -1.3, "disappointed": -2.3, "disappointing": -2.2, "pain": -2.3, "painful": -2.4, "sick": -2.3,
    "nausea": -1.8, "headache": -1.7, "tired": -1.9, "anxiety": -1.9, "depressed": -2.3, "depression": -1.9,
    "worried": -1.2, "fear": -2.2, "scared": -1.9, "hurt": -2.4, "hurts": -2.1, "problem": -1.7,
    "problems": -1.7, "fail": -2.5, "failed": -2.3, "useless": -1.8, "waste": -1.8, "wrong": -2.1,
    "ugly": -2.3, "stupid": -2.4, "rude": -2.0, "slow": -0.9, "cold": -0.3, "bland": -1.2, "gross": -2.1,
    "dirty": -1.9, "broken": -1.9, "lost": -1.3, "died": -2.6, "kill": -3.7, "killed": -3.5, "die": -2.9,
    "no": -1.2, "never": -0.6, "cry": -2.1, "crying": -2.1, "weak": -1.9, "unfortunately": -1.5,
    "negative": -2.7, "suffer": -2.5, "suffering": -2.1, "dizzy": -0.9, "insomnia": -1.6,
}
# Words that negate the valence of the next three words.
NEGATIONS = ("not", "no", "never", "nor", "none", "nobody", "nothing", "neither", "nowhere", "cannot",
             "without", "dont", "don't", "isnt", "isn't", "wasnt", "wasn't", "arent", "aren't", "doesnt",
             "doesn't", "didnt", "didn't", "wont", "won't", "cant", "can't", "couldnt", "couldn't", "shouldnt",
             "shouldn't", "wouldnt", "wouldn't", "aint", "ain't", "hardly", "rarely", "seldom")
# Intensifiers (+1) and dampeners (-1) that scale the following word.
BOOSTERS = {"very": 1, "really": 1, "extremely": 1, "so": 1, "super": 1, "incredibly": 1, "totally": 1,
            "absolutely": 1, "completely": 1, "highly": 1, "most": 1, "too": 1, "quite": 1, "especially": 1,
            "slightly": -1, "somewhat": -1, "barely": -1, "kinda": -1, "little": -1, "partly": -1}
# Published rule weights of the compound rule-based scorer (Hutto and Gilbert, 2014).
BOOST_STEP = 0.293
CAPS_STEP = 0.733
NEGATION_SCALE = -0.74
EXCLAMATION_STEP = 0.292
NORMALISER_ALPHA = 15.0


def _measure(stem: str) -> int:
    """Porter's m: the number of vowel-consonant sequences in the stem."""
    forms = []
    for i, ch in enumerate(stem):
        forms.append("v" if _is_vowel(stem, i) else "c")
    s = "".join(forms)
    return s.count("vc")


def _is_vowel(word: str, i: int) -> bool:
    ch = word[i]
    if ch in "aeiou":
        return True
    if ch == "y":
        return i > 0 and not _is_vowel(word, i - 1)
    return False


def _has_vowel(stem: str) -> bool:
    return any(_is_vowel(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and not _is_vowel(word, len(word) - 1)


def _cvc(word: str) -> bool:
    if len(word) < 3:
        return False
    c1 = not _is_vowel(word, len(word) - 3)
    v = _is_vowel(word, len(word) - 2)
    c2 = not _is_vowel(word, len(word) - 1)
    return c1 and v and c2 and word[-1] not in "wxy"


def _replace(word: str, rules, cond) -> str:
    for suffix, repl in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + repl if cond(stem) else word
    return word


_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
          ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
          ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
          ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
          ("ness", "")]
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism",
          "ate", "iti", "ous", "ive", "ize"]


def porter_stem(word: str) -> str:
    """Stem one lower-case word with Porter's (1980) suffix-stripping rules."""
    if len(word) <= 2:
        return word
    w = word
    # step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, extra = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, extra = w[:-3], True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # steps 2 and 3
    w = _replace(w, _STEP2, lambda s: _measure(s) > 0)
    w = _replace(w, _STEP3, lambda s: _measure(s) > 0)
    # step 4
    for suffix in sorted(_STEP4, key=len, reverse=True):
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1:
                if suffix == "ion":
                    if stem.endswith(("s", "t")):
                        w = stem
                else:
                    w = stem
            break
    # step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w
