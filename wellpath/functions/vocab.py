"""Fixed vocabularies of the wellness domain, stated once.

Commute labels, routing modes, sport emoji, French articles and generated
speeds must equal the labels the HR workbooks and the notifier use.
"""

from __future__ import annotations

# Commute mode labels as stored in the HR table.
WALK = "Marche/running"
BIKE = "Vélo/Trottinette/Autres"
TRANSIT = "Transports en commun"
CAR = "véhicule thermique/électrique"

# Modes that earn the sustainable-mobility bonus.
ACTIVE_MODES = (WALK, BIKE)

# Validated mode given to implausible declarations.
INCORRECT = "incorrect"

# Commute mode -> routing-service travel mode; anything else routes as driving.
ROUTING_MODES = {
    WALK: "walking",
    BIKE: "bicycling",
    TRANSIT: "transit",
    CAR: "driving",
}
DEFAULT_ROUTING_MODE = "driving"

# Plausibility limits in km: walking above 15 and cycling above 25 are incorrect.
COMMUTE_LIMITS_KM = {WALK: 15.0, BIKE: 25.0}

# Bonus rate on gross salary, and the distance limits (km) of the potential bonus.
BONUS_RATE = "0.05"
POTENTIAL_MAX_KM = 25.0
POTENTIAL_NEAR_KM = 5.0

# Sport label -> emoji shown in the notification; other sports get the medal.
SPORT_EMOJI = {
    "Runing": "🏃‍♂️",
    "Randonnée": "🏃‍♂️",
    "Natation": "🏊‍♂️",
    "Vélo": "🚴‍♂️",
    "Tennis": "🎾",
    "Escalade": "🧗‍♂️",
    "Badminton": "🏸",
    "Football": "⚽",
    "Basketball": "🏀",
    "Équitation": "🐎",
    "Boxe": "🥊",
    "Triathlon": "🏊‍♂️🚴‍♂️🏃‍♂️",
    "Tennis de table": "🏓",
    "Rugby": "🏉",
    "Judo": "🥋",
}
DEFAULT_EMOJI = "🏅"

# Sport label -> French partitive article; other sports take "du".
SPORT_ARTICLE = {
    "Randonnée": "de la",
    "Natation": "de la",
    "Escalade": "de l'",
    "Équitation": "de l'",
    "Boxe": "de la",
}
DEFAULT_ARTICLE = "du"

# Generated speed ranges in metres per hour; other sports get no distance.
SPORT_SPEED_M_PER_H = {
    "Randonnée": (3000, 6000),
    "Runing": (5000, 15000),
    "Natation": (600, 2500),
}

# Text standing for "no sport" in the declarations.
NO_SPORT = "NaN"
