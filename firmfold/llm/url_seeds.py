"""Hand-labeled synthetic URLs for bootstrapping the URL classifier, formatted as ``host words/path words``."""

# Gambling, adult, drug, piracy, fraud and advertising sites.
BLOCKED_SEEDS = (
    "best casino/bonus",
    "royal casino/slots",
    "casino online/roulette",
    "vegas casino/blackjack",
    "lucky casino/spins",
    "casino jackpot/deposit",
    "top casinos/bonus",
    "new casinos/baccarat",
    "poker club/deposit",
    "play poker/cash",
    "poker world/bonus",
    "video poker/jackpot",
    "live roulette/baccarat",
    "roulette king/wager",
    "mega slots/spins",
    "free slots/play",
    "blackjack pro/wager",
    "real blackjack/money",
    "jackpot city/bingo",
    "bingo cash/lottery",
    "free bets/odds",
    "sure bets/tips",
    "sports betting/odds",
    "easy betting/sportsbook",
    "gambling hub/sportsbook",
    "crypto gambling/dice",
    "win lottery/lotto",
    "lotto prize/claim",
    "free porn/videos",
    "porn tube/amateur",
    "hot porno/xxx",
    "porno zone/hardcore",
    "xxx videos/milf",
    "xxx cams/sexy",
    "adult cams/nude",
    "adult dating/hookup",
    "nude girls/erotic",
    "sexy milf/hookup",
    "escort girls/erotic",
    "vip escort/escorts",
    "city escorts/fetish",
    "live camgirls/sex",
    "sex chat/camgirls",
    "hentai porn/fetish",
    "hentai club/hardcore",
    "cheap viagra/pills",
    "buy viagra/cialis",
    "generic cialis/order",
    "cheap pills/xanax",
    "diet pills/miracle",
    "buy xanax/tramadol",
    "tramadol online/order",
    "buy steroids/anabolic",
    "anabolic steroids/shop",
    "free warez/keygen",
    "warez zone/cracked",
    "keygen hub/serials",
    "cracked games/torrents",
    "fast torrents/movies",
    "nulled scripts/crack",
    "nulled themes/serials",
    "movie torrent/download",
    "torrent crack/download",
    "payday loans/instant",
    "fast payday/cash",
    "claim prize/winner",
    "bitcoin doubler/profit",
    "crypto doubler/bonus",
    "verify account/login",
    "account unlock/verify",
    "buy followers/cheap",
    "replica watches/cheap",
    "fake ids/replica",
    "carding forum/dumps",
    "carding shop/dumps",
    "spam mailer/bulk",
    "phishing kits/buy",
    "ads track/click",
    "click ads/popunder",
    "adserver net/popunder",
    "banner adserver/click",
    "clickbait hub/ads",
)

# Benign sites, many of which are hard negatives that share words with the blocked seeds.
ALLOWED_SEEDS = (
    "adult education/courses",
    "adult learning/education",
    "adult care/services",
    "young adult/books",
    "adult literacy/classes",
    "sex education/health",
    "sex differences/research",
    "essex county/council",
    "sussex university/courses",
    "middlesex hospital/patients",
    "breast cancer/screening",
    "girls school/admissions",
    "girls football/league",
    "amateur radio/club",
    "amateur astronomy/guide",
    "tube map/travel",
    "traffic cams/roads",
    "carbon dating/science",
    "hardcore punk/history",
    "hot springs/travel",
    "hot sauce/recipes",
    "vip tours/travel",
    "gambling addiction/help",
    "addiction recovery/help",
    "drug safety/research",
    "generic programming/docs",
    "healthy diet/recipes",
    "city pharmacy/hours",
    "miracle garden/visit",
    "malware research/reports",
    "phishing awareness/training",
    "spam filter/docs",
    "scam alerts/advice",
    "fake news/research",
    "loans advice/help",
    "student loans/government",
    "cash flow/accounting",
    "money advice/guide",
    "profit sharing/law",
    "crypto library/docs",
    "bitcoin history/wiki",
    "book prize/winner",
    "insurance claim/help",
    "bank account/login",
    "library account/login",
    "linux download/docs",
    "movie reviews/archive",
    "classic movies/history",
    "board games/dice",
    "chess club/play",
    "video games/reviews",
    "blog themes/download",
    "shell scripts/tutorial",
    "concrete crack/repair",
    "model kits/shop",
    "antique watches/museum",
    "royal academy/science",
    "king school/news",
    "vegas weather/forecast",
    "lucky dog/rescue",
    "sports news/football",
    "live music/tickets",
    "live weather/radar",
    "real estate/homes",
    "new physics/papers",
    "best recipes/easy",
    "best books/reviews",
    "best hikes/guide",
    "top universities/ranking",
    "free software/docs",
    "free library/books",
    "free courses/online",
    "free dictionary/words",
    "free museum/visit",
    "cheap flights/travel",
    "cheap eats/food",
    "cheap hotels/city",
    "buy local/farm",
    "buy tickets/theatre",
    "buy books/order",
    "buy seeds/order",
    "fast trains/timetable",
    "fast food/nutrition",
    "easy gardening/tips",
    "online school/videos",
    "world news/today",
    "science hub/videos",
    "student hub/forum",
    "kids zone/play",
    "time zone/map",
    "photo pro/tips",
    "mega store/garden",
    "support chat/help",
    "instant coffee/shop",
    "bulk foods/market",
    "classified ads/jobs",
    "banner printing/shop",
    "daily news/politics",
    "net zero/climate",
    "win scholarships/students",
    "open data/statistics",
    "home cooking/blog",
)
