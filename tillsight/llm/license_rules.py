"""Signatures of license notices, most specific first within a family.

They are read over texts in lower case whose words are parted by single spaces,
so ``2.0`` is written ``2 0``. A family's rules are tried only on texts that
contain its keyword.
"""

from __future__ import annotations

import re

#: How notices in running text begin.
UNDER = r"(?:released|licen[cs]ed|distributed|available|published) under (?:the )?(?:terms of the )?"

#: keyword: (SPDX-style label, regular expression of the notice)
FAMILIES: dict[str, tuple[tuple[str, str], ...]] = {
    "apache": (
        ("apache-2.0", r"(?:the )?apache (?:software )?licen[cs]e (?:version |v )?2(?: 0)?"),
        ("apache-2.0", r"apache org licenses license 2 0"),
        ("apache-1.1", r"(?:the )?apache (?:software )?licen[cs]e (?:version |v )?1 1"),
        ("apache-1.0", r"(?:the )?apache (?:software )?licen[cs]e (?:version |v )?1(?: 0)?"),
        ("apache-2.0", rf"{UNDER}apache (?:version |v )?2(?: 0)?"),
        ("apache-2.0", r"apache v?2(?: 0)? licen[cs]ed?"),
        ("apache", rf"{UNDER}apache"),
    ),
    "gnu": (
        ("agpl-3.0", r"gnu affero general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3"),
        ("agpl", r"gnu affero general public licen[cs]e"),
        ("lgpl-3.0", r"gnu lesser general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3"),
        ("lgpl-2.1", r"gnu lesser general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )2 1"),
        ("lgpl-2.0", r"gnu library general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )2"),
        ("lgpl", r"gnu (?:lesser|library) general public licen[cs]e"),
        ("gpl-3.0", r"gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )3"),
        ("gpl-2.0", r"gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )2"),
        ("gpl-1.0", r"gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )1"),
        ("gfdl-1.3", r"gnu free documentation licen[cs]e (?:version |v )1 3"),
        ("gfdl-1.2", r"gnu free documentation licen[cs]e (?:version |v )1 2"),
        ("gfdl", r"gnu free documentation licen[cs]e"),
        ("gpl", r"gnu org licenses gpl"),
        ("gpl", r"gnu gpl"),
    ),
    "gpl": (
        ("agpl-3.0", r"agpl ?v? ?3(?: 0)?"),
        ("lgpl-3.0", r"lgpl ?v? ?3(?: 0)?"),
        ("lgpl-2.1", r"lgpl ?v? ?2 1"),
        ("gpl-3.0", r"gpl ?v? ?3(?: 0)?"),
        ("gpl-2.0", r"gpl ?v? ?2(?: 0)?"),
        ("agpl-3.0", r"agpl version 3(?: 0)?"),
        ("lgpl-3.0", r"lgpl version 3(?: 0)?"),
        ("lgpl-2.1", r"lgpl version 2 1"),
        ("gpl-3.0", r"gpl version 3(?: 0)?"),
        ("gpl-2.0", r"gpl version 2(?: 0)?"),
        ("agpl", rf"{UNDER}agpl"),
        ("lgpl", rf"{UNDER}lgpl"),
        ("gpl", rf"{UNDER}gpl"),
        ("gpl", r"(?:under|of) the gpl"),
    ),
    "cc by": (
        ("cc-by-nc-nd-4.0", r"cc by nc nd 4(?: 0)?"),
        ("cc-by-nc-nd-3.0", r"cc by nc nd 3(?: 0)?"),
        ("cc-by-nc-sa-4.0", r"cc by nc sa 4(?: 0)?"),
        ("cc-by-nc-sa-3.0", r"cc by nc sa 3(?: 0)?"),
        ("cc-by-nc-4.0", r"cc by nc 4(?: 0)?"),
        ("cc-by-nc-3.0", r"cc by nc 3(?: 0)?"),
        ("cc-by-nd-4.0", r"cc by nd 4(?: 0)?"),
        ("cc-by-nd-3.0", r"cc by nd 3(?: 0)?"),
        ("cc-by-sa-4.0", r"cc by sa 4(?: 0)?"),
        ("cc-by-sa-3.0", r"cc by sa 3(?: 0)?"),
        ("cc-by-4.0", r"cc by 4(?: 0)?"),
        ("cc-by-3.0", r"cc by 3(?: 0)?"),
        ("cc-by-nc-nd", r"cc by nc nd"),
        ("cc-by-nc-sa", r"cc by nc sa"),
        ("cc-by-nc", r"cc by nc"),
        ("cc-by-nd", r"cc by nd"),
        ("cc-by-sa", r"cc by sa"),
    ),
    "creative commons": (
        ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
        ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike"),
        ("cc-by-nc", r"creative commons attribution non ?commercial"),
        ("cc-by-nd", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
        ("cc-by-sa", r"creative commons attribution share ?alike"),
        ("cc-by", r"creative commons attribution"),
        ("cc0-1.0", r"creative commons (?:cc0|zero)"),
        ("cc", r"(?:under|of) (?:a|the) creative commons licen[cs]e"),
    ),
    "creativecommons": (
        ("cc-by-nc-nd", r"creativecommons org licenses by nc nd"),
        ("cc-by-nc-sa", r"creativecommons org licenses by nc sa"),
        ("cc-by-nc", r"creativecommons org licenses by nc"),
        ("cc-by-nd", r"creativecommons org licenses by nd"),
        ("cc-by-sa", r"creativecommons org licenses by sa"),
        ("cc-by", r"creativecommons org licenses by"),
        ("cc0-1.0", r"creativecommons org publicdomain zero"),
    ),
    "cc0": (("cc0-1.0", r"cc0(?: 1 0)?(?: universal)?"),),
    " mit ": (
        ("mit", rf"{UNDER}mit(?: licen[cs]e)?"),
        ("mit", r"opensource org licenses mit license"),
        ("mit", r"(?:the )?mit(?: x11| expat)? licen[cs]ed?"),
        ("mit", r"licen[cs]e (?:is )?mit"),
    ),
    "isc": (("isc", rf"{UNDER}isc(?: licen[cs]e)?"), ("isc", r"isc licen[cs]ed?")),
    "mpl": (("mpl-2.0", r"mpl ?v? ?2(?: 0)?"), ("mpl-1.1", r"mpl ?v? ?1 1"), ("mpl", rf"{UNDER}mpl")),
    "unlicense": (("unlicense", r"(?:the unlicense|unlicense org)"), ("unlicense", rf"{UNDER}unlicense")),
    "permission is hereby granted": (
        ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
        ("bsl-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
        ("mit-like", r"permission is hereby granted"),
    ),
    "permission to use": (
        ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
        ("hpnd", r"permission to use copy modify and distribute this software and its documentation for any purpose"),
    ),
    "redistribution": (
        ("bsd-4-clause", r"redistributions? (?:and use )?[^\n]{0,900}all advertising materials mentioning features"),
        ("bsd-3-clause", r"redistribution and use in source and binary forms [^\n]{0,1200}neither the name"),
        ("bsd-2-clause", r"redistribution and use in source and binary forms"),
    ),
    "bsd": (
        ("bsd-2-clause", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)(?: licen[cs]e)?"),
        ("bsd-3-clause", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?"),
        ("bsd-4-clause", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?"),
        ("0bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)(?: licen[cs]e)?"),
        ("bsd", r"bsd (?:style )?licen[cs]ed?"),
        ("bsd", rf"{UNDER}bsd"),
    ),
    "mozilla": (
        ("mpl-2.0", r"mozilla public licen[cs]e (?:version |v )?2(?: 0)?"),
        ("mpl-1.1", r"mozilla public licen[cs]e (?:version |v )?1 1"),
        ("mpl-1.0", r"mozilla public licen[cs]e (?:version |v )?1(?: 0)?"),
        ("mpl", r"mozilla public licen[cs]e"),
        ("mpl-2.0", r"mozilla org mpl 2 0"),
    ),
    "eclipse": (
        ("epl-2.0", r"eclipse public licen[cs]e (?:version |v )?2(?: 0)?"),
        ("epl-1.0", r"eclipse public licen[cs]e (?:version |v )?1(?: 0)?"),
        ("edl-1.0", r"eclipse distribution licen[cs]e"),
        ("epl", r"eclipse public licen[cs]e"),
    ),
    "public domain": (
        ("unlicense", r"this is free and unencumbered software released into the public domain"),
        ("pddl-1.0", r"public domain dedication and licen[cs]e"),
        ("public-domain", r"(?:released|placed|dedicated|is) (?:into |in |to )?the public domain"),
    ),
    "license": (
        ("afl-3.0", r"academic free license"),
        ("apsl-2.0", r"apple public source license"),
        ("artistic-2.0", r"artistic license (?:version )?2(?: 0)?"),
        ("artistic-1.0", r"artistic license"),
        ("beerware", r"beer ?ware license"),
        ("bittorrent-1.1", r"bittorrent open source license"),
        ("bsl-1.0", r"boost software license"),
        ("busl-1.1", r"business source license"),
        ("cddl-1.1", r"common development and distribution license (?:version )?1 1"),
        ("cddl-1.0", r"common development and distribution license"),
        ("cpal-1.0", r"common public attribution license"),
        ("cpl-1.0", r"common public license"),
        ("cecill", r"cecill (?:free software )?license"),
        ("ecl-2.0", r"educational community license"),
        ("elastic-2.0", r"elastic license"),
        ("ibm-ipl", r"ibm public license"),
        ("isc", r"isc license"),
        ("lppl", r"latex project public license"),
        ("ms-pl", r"microsoft public license"),
        ("ms-rl", r"microsoft reciprocal license"),
        ("ncsa", r"university of illinois ncsa open source license"),
        ("odbl-1.0", r"open database license"),
        ("odc-by-1.0", r"open data commons attribution license"),
        ("ofl-1.1", r"sil open font license"),
        ("osl-3.0", r"open software license"),
        ("openssl", r"openssl license"),
        ("openrail", r"open ?rail(?: m)? license"),
        ("php", r"php license"),
        ("postgresql", r"postgresql license"),
        ("psf-2.0", r"python software foundation license"),
        ("ql", r"q public license"),
        ("rpl", r"reciprocal public license"),
        ("ruby", r"ruby license"),
        ("sleepycat", r"sleepycat license"),
        ("sspl-1.0", r"server side public license"),
        ("upl-1.0", r"universal permissive license"),
        ("vim", r"vim license"),
        ("w3c", r"w3c software (?:notice and )?license"),
        ("wtfpl", r"do what the fuck you want to public license"),
        ("zlib", r"zlib(?: libpng)? license"),
        ("zpl", r"zope public license"),
        ("proprietary", r"commercial license agreement"),
        ("proprietary", r"end user license agreement"),
    ),
    "european union": (("eupl", r"european union public licen[cs]e"),),
    "open government": (("ogl", r"open government licen[cs]e"),),
    "rights reserved": (("all-rights-reserved", r"all rights reserved"), ("some-rights-reserved", r"some rights reserved")),
}


#: Both spellings of the licenses that are known by name only.
FAMILIES["licence"] = tuple((label, regex.replace("license", "licence")) for label, regex in FAMILIES["license"])

#: Sites with a page for each license, whose addresses end in its label.
SITES = ("opensource org", "spdx org", "choosealicense com")


def required_words(regex: str) -> str:
    """The longest fixed stretch of a signature, which every match contains."""
    return max(re.split(r"\((?:[^()]|\([^()]*\))*\)\??|\[[^]]*\](?:\{[^}]*\})?|.\?", regex), key=len)


def signature_rules() -> dict[str, list[tuple[int, str, float, str, str]]]:
    """keyword: (rank, label, strength, regular expression, required words); a lower rank goes first.

    Machine-readable tags (``SPDX-License-Identifier: ...``) and addresses of
    license pages are written from the labels and come before all prose notices.
    Of those, the ones that name a version come first, whatever their family.
    """
    labels = sorted({label for rules in FAMILIES.values() for label, _ in rules}, key=lambda x: (-len(x), x))
    words = {label: " ".join(re.findall("[a-z0-9]+", label)) for label in labels}
    written = [("spdx", label, f"spdx license identifier {words[label]}(?: only| or later)?") for label in labels]
    written += [(site, label, f"{site} licenses? {words[label]}(?: only| or later)?") for site in SITES for label in labels]
    prose = [(keyword, *rule) for keyword, rules in FAMILIES.items() for rule in rules]
    prose.sort(key=lambda rule: not re.search(r"\d", rule[1]))
    ranked: dict[str, list] = {}
    for rank, (keyword, label, regex) in enumerate(written + prose):
        strength = 1.0 if rank < len(written) else 0.9 if re.search(r"\d$", label) else 0.7
        ranked.setdefault(keyword, []).append((rank, label, strength, regex, required_words(regex)))
    return ranked
