"""Matching rules: alias table, title patterns and product feature patterns.

The values below define which records land in the same block, so they are
kept exactly as the matcher was tuned: patterns in Python ``re`` syntax
(translated for Spark by ``dupelink.functions.regex.to_java``), lists in
the order they are applied.  Changing any of them changes the blocks.
"""

from __future__ import annotations

# Alias rules for product text: canonical term -> variants.  Rules run top
# to bottom and left to right; each variant is replaced as a whole word by
# its canonical term and the next rule sees the result.  Repeated variants
# and identity rules are kept as tuned.
ALIASES: list[tuple[str, list[str]]] = [
    ("class", ["classe", "clase", "clas ", "klasse", "cl "]),
    ("uhsi", ["uhs1", "uhs-i", "ultra high-speed"]),
    ("type-c", ["typec", "type c", "usb-c", "usbc"]),
    ("extreme", ["extrem"]),
    ("att4", ["attach"]),
    ("adapter", ["adapter", "adaptateur", "adaptador", "adattatore"]),
    ("memory", ["memoria", "mémoire", "memória", "memoria", "memory", "geheugen",
                "memoría", "menor", "mem", "memoire", "memoria"]),
    ("flash drive", ["usb stick", "usb flash drive", "pen drive", "usb drive",
                     "flash drive", "flash disk", "usb flash", "usb stick",
                     "pen drive", "usb-flash", "pendrive", "memory stick"]),
    ("hard drive", ["harddisk", "hard disk", "hdd", "external drive",
                    "external hard drive", "hard disk drive", "harddrive",
                    "disk drive"]),
    ("ssd", ["solid state drive", "ssd drive", "solid-state drive", "ssd disk"]),
    ("micro sd", ["microsd", "micro sd card", "micro sdxc", "micro sd hc",
                  "micro sdhc", "micro sdxc"]),
    ("sd card", ["sdcard", "sd card", "sd memory card", "sdhc", "sdxc",
                 "secure digital card"]),
    ("usb", ["usb3", "usb2", "usb 3.0", "usb 2.0", "usb 3", "usb 2", "usb-c",
             "usbc", "type-c", "type c"]),
    ("portable", ["portátil", "portatif", "portatile", "portabel", "tragbar"]),
    ("wireless", ["wireless", "wireless", "sin cables", "sans fil", "kabellos",
                  "draadloos", "senza fili"]),
    ("charger", ["charging", "ladegerät", "chargeur", "caricatore", "lader",
                 "charg"]),
    ("camera", ["camcorder", "kamera", "cámara", "caméra", "fotocamera",
                "videocamera", "webcam", "cam"]),
    ("lens", ["objective", "objektiv", "lente", "lentille", "objetivo",
              "linsen", "lins"]),
    ("screen", ["display", "monitor", "scherm", "écran", "pantalla",
                "bildschirm"]),
    ("battery", ["akku", "batteria", "batería", "batterie", "batterij", "bat"]),
    ("phone", ["smartphone", "telefono", "téléphone", "telefone", "handy",
               "mobiltelefon", "handtelefon", "cell phone"]),
    ("laptop", ["notebook", "portátil", "ordinateur portable", "laptop",
                "tragbarer computer"]),
    ("tablet", ["tab", "slate", "pad", "pills", "tablette", "tableta",
                "tablet computer"]),
]

# Title feature patterns, matched case-insensitively and separately over the
# raw title; a pattern with a capture group contributes that group.
TITLE_PATTERNS: list[str] = [
    r"\b[A-Z0-9]{2,10}-[A-Z0-9]{2,10}\b",
    r"\b\d+\s?(GB|MB|TB|GHz|MHz)\b",
    r"\b\w+\b",
    r"\b[vV]er\.?\s?[0-9]+(\.[0-9]+)?\b",
    r"\b[A-Z0-9]+[-_][A-Z0-9]+[-_][A-Z0-9]+\b",
    r"\b(?:ID|Code|Part)\s?#?:?\s?[A-Z0-9]+\b",
    r"\b\d+GB\b",
    r"\b\d+MB/s\b",
    r"USB\s?\d+\.\d+",
    r"\bSDXC\b|\bSDHC\b|\bMicroSDHC\b|\bMicroSDXC\b",
    r"\bUHS-I\b|\bUHS-II\b",
    r"\b\d{3,4}x\b",
    r"\bV\d+\b",
    r"Class\s?\d+",
    r"\b\d+MB\b",
    r"\b\d+\s?GB\b",
    r"\bAdapter\b",
    r"\bFlash\b",
    r"Pro|Ultra|Extreme",
]

# Known brands, matched as whole words in cleaned (lower-case) text.
BRAND_PATTERN = (r"\b(intenso|lexar|logilink|pny|samsung|sandisk|kingston|sony"
                 r"|toshiba|transcend)\b")

# Model shapes in cleaned text, in this order: model codes (words with
# digits), product lines (matched as word prefixes), vendor part numbers
# (matched anywhere) and short model codes (word prefixes).
MODEL_PATTERNS: list[str] = [
    r"\b([\(]*[\w]+[-]*[\d]+[-]*[\w]+[-]*[\d+]*|[\d]+[\w]|[\w][\d]+)",
    r"\b(datatraveler|extreme[p]?|exceria[p]?|dual[\s]*(?!=sim)|evo|xqd|ssd"
    r"|cruzer[\w+]*|glide|blade|basic|fit|force|basic line|jump\s?drive|hxs"
    r"|rainbow|speed line|premium line|att4|attach|serie u|r-serie|beast|fury"
    r"|impact|a400|sd[hx]c|uhs[i12][i1]*|note\s?9|ultra)",
    r"(thn-[a-z][\w]+|ljd[\w+][-][\w]+|ljd[sc][\w]+[-][\w]+|lsdmi[\d]+[\w]+"
    r"|lsd[0-9]{1,3}[gb]+[\w]+|ljds[0-9]{2}[-][\w]+|usm[0-9]{1,3}[\w]+"
    r"|sdsq[a-z]+[-][0-9]+[a-z]+[-][\w]+|sdsd[a-z]+[-][0-9]+[\w]+[-]*[\w]*"
    r"|sdcz[\w]+|mk[\d]+|sr-g1[\w]+)",
    r"\b(c20[mc]|sda[0-9]{1,2}|g1ux|s[72][05]|[unm][23]02|p20|g4|dt101|se9"
    r"|[asm][0-9]{2})",
]

# English colour words, matched as whole words in cleaned text.
COLOR_PATTERN = (r"\b(black|white|red|blue|green|yellow|pink|purple|orange|brown"
                 r"|gray|grey|silver|gold|beige|ivory|turquoise|violet|navy|teal"
                 r"|maroon|burgundy|magenta|cyan|lime|olive)\b")

# Thresholds and the block cap of the two matchers.
TITLE_THRESHOLD = 0.5
OFFER_THRESHOLD = 0.7
BLOCK_CAP = 100

# Text a missing title or name is scored and keyed as.
MISSING_TEXT = "nan"
