"""Word lists for detecting person names and generating surrogate names."""

# Common given names, by script and kind.
GIVEN_NAMES = {
    (
        "Latin",
        "female_name",
    ): """Alice Amélie Anna Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria María Marie Mary Monika Nathalie
        Olivia Patricia Petra Priya Sabine Sarah Sofía Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male_name",
    ): """Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David François Hans Jacques
        James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel Nicolas Paul Pedro Peter
        Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female_name",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male_name",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female_name"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male_name",
    ): "Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης".split(),
}

# Honorific titles, keyed by the kind of given name that follows them.
TITLES = {
    "female_name": "Doña Frau Madame Miss Mlle Mme Mrs Ms Señora Señorita Sra Госпожа Κυρία".split(),
    "male_name": "Herr Herrn Monsieur Mr Señor Sir Господин Κύριος".split(),
    "given_name": "Dr Prof Professor Доктор".split(),
}

# Consonants and vowels used to generate surrogate words, by script.
PHONEMES = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειο"),
}

# Suffixes for surrogate names, by script and kind.
NAME_SUFFIXES = {
    "Latin": {
        "female_name": "lia na ra ssa",
        "male_name": "ld mond rio rt",
        "given_name": "n ry s",
        "female_surname": "berg ler nez son ton",
        "male_surname": "berg ler nez son ton",
    },
    "Cyrillic": {
        "female_name": "ла на рия",
        "male_name": "мир н слав",
        "given_name": "ня ша",
        "female_surname": "лина нова рская",
        "male_surname": "лин нов рский",
    },
    "Greek": {
        "female_name": "λία νή ρίνα",
        "male_name": "λής νός ρίας",
        "given_name": "λ ν",
        "female_surname": "νάκη ροπούλου τίδου",
        "male_surname": "νάκης ρόπουλος τίδης",
    },
}

# Matches feminine surname endings in scripts with gendered surnames.
FEMALE_SURNAME_ENDING = "[аяαάηήυύ]$"
