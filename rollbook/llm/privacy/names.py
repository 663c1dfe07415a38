"""Reference data for person and street names, and the alphabet of each script."""

# Common given names, keyed by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Amanda Amy Ana Angela Anna Anne Barbara Camila Carmen Caroline Catherine Charlotte Christine "
        "Claire Claudia Deborah Diana Elena Elizabeth Emily Emma Fatima Francesca Gabriela Hannah Helen Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika Nancy "
        "Nicole Olivia Patricia Rachel Rebecca Sandra Sarah Sofia Sophie Stephanie Susan Teresa Ursula Valentina"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel "
        "David Diego Edward Eric Fernando François George Giovanni Hans Henry Ivan Jacob Jacques James Jason Javier "
        "John Jorge José Joseph Joshua Juan Kenneth Klaus Luis Manuel Marco Matthew Michael Miguel Mohammed Nicolas "
        "Patrick Paul Pedro Peter Pierre Richard Robert Ryan Samuel Stefan Stephen Steven Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("Arabic", "male"): "أحمد إبراهيم خالد محمد محمود مصطفى يوسف".split(),
}

# Suffixes for generated given names, keyed by script and gender.
GIVEN_NAME_ENDINGS = {
    ("Latin", "female"): "a ella ette ia ina".split(),
    ("Latin", "male"): "an ard ert o us".split(),
    ("Cyrillic", "female"): "ана ина ия".split(),
    ("Cyrillic", "male"): "ан ий ор".split(),
    ("Greek", "female"): "η ία ίνη".split(),
    ("Greek", "male"): "ας ης ος".split(),
    ("Arabic", "female"): "اء ة ى".split(),
    ("Arabic", "male"): "ان ود يم".split(),
}

# Titles that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Doña Frau Madame Miss Mme Mrs Ms Señora Sra السيدة الدكتورة".split(),
    "male": "Herr Herrn Monsieur Mr Señor Sir السيد الدكتور".split(),
    None: "Dr Prof Professor".split(),
}

# Context cues: phrases that directly precede a name, and verbs that directly follow one.
WORDS_BEFORE_NAMES = (
    "Author:",
    "Dear",
    "Name:",
    "Regards,",
    "Sincerely,",
    "heiße",
    "llamo",
    "m'appelle",
    "name is",
)
WORDS_AFTER_NAMES = "asked dijo replied sagte said says told wrote".split()

# Lowercase particles within a name, as in "van der Berg".
PARTICLES = (
    "al bin da de del della den der di dos du ibn la le ten ter van von بن بنت".split()
)

# Words that could be mistaken for a name: sentence starters, as in "Elm Dr. The house", and generic forms of address.
NAME_STOP_WORDS = (
    "An And As At But For He If In It Of On She That The There These They This To We When With You Das Der Die "
    "All Colleague Colleagues Customer Friend Friends Madam Reader Team User إلى أن على عن في مع من هو هي"
).split()

# Common Chinese family names that rarely start an ordinary word, and titles that follow a name.
HAN_FAMILY_NAMES = "王李张刘陈杨赵吴徐孙朱郭"
HAN_TITLES = "先生 女士 小姐 教授 博士 老师".split()

# Gendered family name suffixes.
FAMILY_NAME_ENDINGS = (
    "ova eva ov ev ska ski ова ева ина ская ов ев ин ский ου ος ης ας".split()
)

# Street types, written as a separate word, as in "12 Elm Road", or as a suffix, as in "Ulmenallee 12".
STREET_WORDS = "Avenue Boulevard Drive Lane Road Street".split()
STREET_ENDINGS = "allee gasse strasse straße".split()

# Uppercase letters of each cased script, used for initials.
CAPITALS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ÁÅÄÉÍÓÖØÚÜ",
    "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)

# Lowercase letters used to generate surrogates, split into vowels and consonants where a script has both.
VOWELS = {"Latin": "aeiou", "Cyrillic": "аеиоуя", "Greek": "αεηιουω"}
LETTERS = {
    "Latin": "bcdfghjklmnprstvwz",
    "Cyrillic": "бвгдзклмнпрстфхш",
    "Greek": "βγδζθκλμνπρτφχ",
    "Arabic": "بتجحدرزسشعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטילסעקרשת",
    "Devanagari": "कगचजतदनपबमयरलवसह",
    "Hiragana": "あいうえおかきくけこさしすせそたなまやらわ",
    "Katakana": "アイウエオカキクケコサシスセソタナマヤラワ",
    "Hangul": "가나다라마바사아자차카타파하",
    "Han": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",
}
