"""Built-in word lists for the languages that the operators support by default."""

# The most frequent function words of each language.
FUNCTION_WORDS = {
    "en": """the of and to a in is that it for was on with as by be this are at from or an not but
        have has had he she they we you i his her their my our your if how what when which who
        there then each so were been will would can""",
    "de": """der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
        es an er sie wir ich hat dass nach bei wie wenn oder aber mein ihr""",
    "fr": """de la le et les des en un du une que pour est dans qui par sur pas au avec il elle ce
        ne se plus nous vous je son sont mais si mon votre combien""",
    "es": """de la que el en y los se las del un por con no una su para al es lo como más pero sus
        le este si mi cuántos""",
}

COMMON_WORDS = tuple(dict.fromkeys(" ".join(FUNCTION_WORDS.values()).split()))
