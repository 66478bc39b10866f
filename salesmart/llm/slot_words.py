"""English word lists used to identify the parameter slots in a question."""

NUMBERS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and other measures. UNITS adds their "s" plurals.
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram tonne ton ounce pound
    milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso
    degree watt volt joule calorie acre hectare
""".split()
# Abbreviations and units with irregular plurals.
_OTHER_UNITS = """
    mm cm km ft inch inches foot feet mg kg oz lb lbs ml sec min hr hrs usd eur gbp yen percent mph
""".split()
UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_OTHER_UNITS]

# Gendered pronouns can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()

# Common sentence-initial words, which are not treated as proper names when capitalized.
SENTENCE_STARTERS = """
    a an the this that these those each every all some any no there it its they their we you
    what which who whose when where why how if then so and but or because since while after before
    in on at by for from of to with as is are was were do does did can could will would should
    find calculate compute determine solve suppose let given
""".split()
