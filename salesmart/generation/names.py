"""Name and word lists for synthetic data generation."""

# Fictional island geography and the product hierarchy of a seaside general store, in ID order.
COUNTRIES = ("Marenland", "Estavia", "Kjölvik")
REGIONS = (
    "Amber Coast",
    "Heron Fens",
    "Slate Highlands",
    "Outer Skerries",
    "Vale of Tarn",
)
CITIES = """
    Brinehaven Cormorant Dunlin Eiderholm Fulmar Gullwick Hawser Ivybeck Jetsam Kelpford Lanternby
    Mizzen Netherquay Oarsund Petrel Quillmouth Rudderton Saltmère Tidewell Ullsfjörd
""".split()
SUBCATEGORIES_BY_CATEGORY = {
    "Boating": ("Ropes", "Sails", "Charts"),
    "Angling": ("Rods", "Lures", "Nets"),
    "Music": ("Strings", "Drums", "Sheet music"),
    "Stationery": ("Inks", "Journals", "Envelopes"),
    "Pets": ("Aquariums", "Leashes", "Birdseed"),
    "Optics": ("Binoculars", "Telescopes", "Magnifiers"),
    "Games": ("Puzzles", "Kites", "Marbles"),
    "Crafts": ("Potter's clay", "Yarn", "Beads"),
}

# Common nouns; each product name combines two of them.
PRODUCT_WORDS = """
    барвінок берег бурштин верба веселка вітрило вогник гай горизонт граніт джерело діброва
    долина жайвір затока зірка злива зоря іскра калина каштан кедр клен колос комета корал
    криниця кришталь лагуна лелека лиман мальва маяк мозаїка мрія обрій озеро оксамит орбіта
    перлина полонина промінь ранок роса світанок серпанок смерека сокіл сонях степ стріла
    сузір'я тополя хвиля явір якір
""".split()

# Common given names and surnames; each synthetic full name combines one of each.
GIVEN_NAMES = """
    Андрій Анна Богдан Валентина Василь Вікторія Галина Григорій Данило Дарина Дмитро Євген
    Зоряна Іван Ірина Катерина Леся Максим Марія Микола Назар Наталія Оксана Олег Олена Остап
    Павло Роман Світлана Соломія Софія Тарас Тетяна Христина Юрій Ярослав
""".split()
SURNAMES = """
    Бойко Бондар Бондаренко Василенко Вовк Гаврилюк Гончар Гриценко Данилюк Демченко Захарченко
    Іваненко Клименко Коваль Коваленко Ковальчук Козак Кравець Кравченко Кушнір Левченко Лисенко
    Мазур Марченко Мельник Мороз Олійник Павленко Петренко Поліщук Романюк Руденко Савченко
    Сидоренко Ткач Ткаченко Федоренко Швець Шевчук Юрченко
""".split()

# Email address components. The domains are reserved for examples, so no address is deliverable.
MAILBOX_WORDS = (
    "berizka dub kalyna khvylia leleka lys sokil sova step vesna yavir zoria".split()
)
MAIL_DOMAINS = ("example.com", "example.net", "example.org")
