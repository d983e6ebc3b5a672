"""Signature rules for detecting licences and rights statements.

Patterns match normalised text: lowercase words separated by single spaces, without punctuation, so
``CC BY-SA 4.0`` becomes ``cc by sa 4 0``. A rule is evaluated only on texts that contain its keyword, so
every match of its pattern must include that keyword. Ties go to the rule listed first.
"""

from dataclasses import dataclass

# Priorities, from weakest to strongest evidence: a generic rights statement, a licence name, a name and
# version, a qualified name or version, and an excerpt of the licence text.
STATEMENT, NAME, VERSION, QUALIFIED, TEXT = PRIORITIES = range(1, 6)


@dataclass(frozen=True)
class Signature:
    """A detection rule. Matches of a ``pinned`` rule are always reported and never suppress other matches."""

    label: str
    priority: int
    keyword: str
    pattern: str
    pinned: bool = False


PINNED_SIGNATURES = [
    Signature("mit", NAME, "mit", "under the mit license", pinned=True),
    Signature("apache-2", VERSION, "apache", "apache license version 2", pinned=True),
    Signature("cc-by-nc", NAME, "nc", "cc by nc", pinned=True),
]

_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "(?:of the license )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"

# Licence text excerpts: label, keyword, pattern.
_LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party[ ’]s patent rights are granted",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    ("bsl-1", "boost", "boost org license 1 0 txt"),
    (
        "bsl-1",
        "processor",
        "machine executable object code generated by a source language processor",
    ),
    (
        "bsl-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "unlicense",
        "compile",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    (
        "mpl-1.1",
        "mozilla",
        "contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "mpl-2-no-copyleft-exception",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "mpl-2",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("gpl", "gnu", "you should have received a copy of the gnu general public license"),
    (
        "lgpl",
        "gnu",
        "you should have received a copy of the gnu (?:lesser|library) general public license",
    ),
    (
        "agpl",
        "affero",
        "you should have received a copy of the gnu affero general public license",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "epl",
        "eclipse",
        "accompanying materials are made available under the terms of the eclipse",
    ),
    ("ofl", "font", "with reserved font names?"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "eupl",
        "eupl",
        "approved by the european commission subsequent versions of the eupl",
    ),
    (
        "cecill",
        "cecill",
        "this software is governed by the cecill license under french law",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "tcl",
        "royalty",
        "no written agreement license or royalty fee is required for any of the authorized uses",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "rsa-md",
        "rsa",
        "identified as the rsa data security inc md[245] message digest algorithm",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("sunpro", "sunpro", "developed at sunpro a sun microsystems inc business"),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "latex2e",
        "verbatim",
        "permission is granted to make and distribute verbatim copies of this manual",
    ),
    (
        "verbatim-only",
        "verbatim",
        "verbatim copying and distribution of this entire [a-z]+ (?:is|are) permitted",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("vim", "charityware", "vim is charityware"),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "elastic-2",
        "hosted",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    ("busl", "licensor", "the licensor may make an additional use grant"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
    (
        "classpath-exception",
        "linking",
        "linking this library statically or dynamically with other modules",
    ),
    (
        "font-exception",
        "embed",
        "if you create a document which uses this font and embed this font",
    ),
    (
        "bison-exception",
        "bison",
        "a larger work that contains part or all of the bison parser skeleton",
    ),
    (
        "autoconf-exception",
        "autoconf",
        "a program that contains a configuration script generated by autoconf",
    ),
    (
        "libtool-exception",
        "libtool",
        "part of a program or library that is built using gnu libtool",
    ),
]

# Licence names: label, keyword, pattern, and the versions that may follow the name.
_LICENSE_NAMES = [
    (
        "mit",
        "mit",
        f"mit (?:style )?{_LICENSE}d?|{_LICENSE}(?: identifier)? mit|licensed under (?:the )?mit",
        "",
    ),
    ("mit", "lizenz", "unter der mit lizenz", ""),
    ("mit", "licencia", "licencia mit", ""),
    ("mit", "expat", f"expat {_LICENSE}", ""),
    ("mit-0", "attribution", "mit no attribution", ""),
    ("x11", "x11", f"x11 {_LICENSE}", ""),
    ("apache", "apache", f"apache (?:software |public )?{_LICENSE}", "1.0 1.1 2.0"),
    (
        "apache",
        "apache",
        "(?:licen[sc]e(?: identifier)?|licencia|licensed under) apache|apache lizenz",
        "1.1 2.0",
    ),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?", ""),
    ("0bsd", "0bsd", "0bsd", ""),
    ("isc", "isc", f"isc {_LICENSE}|{_LICENSE}(?: identifier)? isc", ""),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|{_LICENSE} identifier zlib", ""),
    ("bsl", "boost", f"boost software {_LICENSE}", "1.0"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "1.0 1.1 2.0"),
    ("npl", "netscape", f"netscape public {_LICENSE}", "1.0 1.1"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "1.0 2.0"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}", "1.0"),
    ("cpl", "common", f"common public {_LICENSE}", "1.0"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}", "1.0"),
    ("ipl", "ibm", f"ibm public {_LICENSE}", "1.0"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {_LICENSE}",
        "1.0 1.1",
    ),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    ("eupl", "european", f"european union public {_LICENSE}", "1.0 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1.0 1.1 1.2"),
    ("cecill", "cecill", "cecill", "1.1 2.0 2.1"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}", "1.0 2.0"),
    ("afl", "academic", f"academic free {_LICENSE}", "2.1 3.0"),
    ("osl", "software", f"open software {_LICENSE}", "2.1 3.0"),
    ("ecl", "educational", f"educational community {_LICENSE}", "1.0 2.0"),
    ("apsl", "apple", f"apple public source {_LICENSE}", "2.0"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}", ""),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}", ""),
    ("psf", "python", f"python software foundation {_LICENSE}", "2.0"),
    ("php", "php", f"php {_LICENSE}", "3.0 3.01"),
    ("ruby", "ruby", f"ruby {_LICENSE}|same terms as ruby", ""),
    ("perl", "perl", "same terms as (?:the )?perl(?: 5)?(?: itself)?", ""),
    ("openssl", "openssl", f"openssl {_LICENSE}", ""),
    ("openldap", "openldap", f"openldap public {_LICENSE}", "2.8"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}", ""),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}", ""),
    ("vim", "vim", f"vim {_LICENSE}", ""),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document |notice and )?{_LICENSE}",
        "",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?", "3.0"),
    ("zpl", "zope", f"zope public {_LICENSE}", "2.0 2.1"),
    ("qpl", "q", f"q public {_LICENSE}", "1.0"),
    ("upl", "permissive", f"universal permissive {_LICENSE}", "1.0"),
    ("mulan-psl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)", "1.0 2.0"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}", "1.0"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}", ""),
    ("aal", "assurance", f"attribution assurance {_LICENSE}", ""),
    ("aladdin", "aladdin", f"aladdin free public {_LICENSE}", ""),
    ("apl", "adaptive", f"adaptive public {_LICENSE}", "1.0"),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}", "1.0"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}", "1.0 2.0"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}", "1.1"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}", ""),
    ("hpnd", "historical", "historical permission notice and disclaimer", ""),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}", ""),
    ("lpl", "lucent", f"lucent public {_LICENSE}", "1.0 1.02"),
    ("miros", "miros", f"miros {_LICENSE}", ""),
    ("nasa", "nasa", "nasa open source agreement", "1.3"),
    ("ngpl", "nethack", f"nethack general public {_LICENSE}", ""),
    ("nposl", "profit", f"non profit open software {_LICENSE}", "3.0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}", "1.1 1.5"),
    ("rpsl", "realnetworks", f"realnetworks public source {_LICENSE}", "1.0"),
    ("sgi-b", "sgi", f"sgi free software {_LICENSE} b", "1.1 2.0"),
    ("sissl", "standards", f"sun industry standards source {_LICENSE}", "1.1 1.2"),
    ("spl", "sun", f"sun public {_LICENSE}", "1.0"),
    ("watcom", "watcom", f"open watcom public {_LICENSE}", "1.0"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}", "3.1"),
    ("ypl", "yahoo", f"yahoo public {_LICENSE}", "1.0 1.1"),
    ("zimbra", "zimbra", f"zimbra public {_LICENSE}", "1.3 1.4"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?gpl", "2.0 3.0"),
    ("gpl", "publique", "licence publique g[ée]n[ée]rale (?:de )?gnu", "2.0 3.0"),
    ("gpl", "licencia", "licencia p[úu]blica general (?:de )?gnu", "2.0 3.0"),
    ("gfdl", "dokumentation", "gnu lizenz f[üu]r freie dokumentation", "1.2 1.3"),
    (
        "gfdl",
        "libre",
        "licen(?:ce|cia) de documenta(?:tion|ci[óo]n) libre (?:de )?gnu",
        "1.2 1.3",
    ),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)", "1.1 1.2 2.0"),
    ("tapr-ohl", "tapr", f"tapr open hardware {_LICENSE}", "1.0"),
    ("shl", "solderpad", f"solderpad hardware {_LICENSE}", "0.51 2.0 2.1"),
    ("ipa", "ipa", f"ipa font {_LICENSE}", ""),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}", "1.0"),
    ("lppl", "latex", f"latex project public {_LICENSE}", "1.2 1.3 1.3c"),
    ("ofl", "font", f"open font {_LICENSE}", "1.0 1.1"),
    ("sspl", "server", f"server side public {_LICENSE}", "1.0"),
    ("busl", "business", f"business source {_LICENSE}", "1.1"),
    ("elastic", "elastic", f"elastic {_LICENSE}", "2.0"),
    ("fsl", "functional", f"functional source {_LICENSE}", "1.0 1.1"),
    ("rsal", "redis", f"redis source available {_LICENSE}", "2.0"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE}", "1.0"),
    ("parity", "parity", f"parity public {_LICENSE}", "6.0 7.0"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}", "3.0"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|small business|shield|strict)",
        "",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}", "2.1 3.0"),
    ("openrail", "openrail", "openrail", ""),
    ("odbl", "database", f"open database {_LICENSE}", "1.0"),
    ("odbl", "odbl", "odbl", "1.0"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}", "1.0"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}", "1.0"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
        "1.0",
    ),
    ("ogl-uk", "government", f"open government {_LICENSE}", "1.0 2.0 3.0"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada", ""),
    ("open-parliament", "parliament", f"open parliament {_LICENSE}", "3.0"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data", "1.0 2.0"),
    ("iodl", "italian", f"italian open data {_LICENSE}", "1.0 2.0"),
    ("sodl", "singapore", f"singapore open data {_LICENSE}", "1.0"),
    ("c-uda", "computational", "computational use of data agreement", "1.0"),
    ("o-uda", "agreement", "open use of data agreement", "1.0"),
    ("etalab", "ouverte", "licence ouverte(?: etalab)?", "1.0 2.0"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland(?: namensnennung| zero)?", "2.0"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre", "1.3"),
    ("opl", "publication", f"open publication {_LICENSE}", "1.0"),
    ("open-game", "game", f"open game {_LICENSE}", "1.0 1.0a"),
    ("dsl", "science", f"design science {_LICENSE}", ""),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}", ""),
    (
        "cc",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licen(?:ce|cia) creative commons",
        "",
    ),
    ("cc0", "cc0", "cc0", ""),
    (
        "cc0",
        "zero",
        "(?:creative commons|cc|creativecommons org publicdomain) zero",
        "",
    ),
]

# Names that only match with a version or a qualifier: label, keyword, pattern.
_QUALIFIED_NAMES = [
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd {_LICENSE}",
    ),
    ("0bsd", "bsd", f"zero clause bsd(?: {_LICENSE})?|bsd zero clause"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2", "mpl", f"mpl {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
]

# Statements that grant or reserve rights without naming a licence: label, keyword, pattern.
_STATEMENTS = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "förbehållna", "alla rättigheter förbehållna"),
    ("all-rights-reserved", "forbeholdes", "alle rettighe[dt]er forbeholdes"),
    ("all-rights-reserved", "pidätetään", "kaikki oikeudet pidätetään"),
    ("all-rights-reserved", "zastrzeżone", "wsz(?:elkie|ystkie) prawa zastrzeżone"),
    ("all-rights-reserved", "vyhrazena", "všechna práva vyhrazena"),
    ("all-rights-reserved", "fenntartva", "minden jog fenntartva"),
    ("all-rights-reserved", "rezervate", "toate drepturile (?:sunt )?rezervate"),
    ("all-rights-reserved", "saklıdır", "(?:tüm hakları|her hakkı) saklıdır"),
    ("all-rights-reserved", "защищены", "все права защищены"),
    (
        "by-permission",
        "permission",
        "(?:reprinted|reproduced|republished) (?:with|by) (?:kind |the )?permission",
    ),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "no-reproduction",
        "reproduced",
        "no part of this (?:book|publication|work|document) may be reproduced",
    ),
    (
        "no-reproduction",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use)(?: [^ ]+){0,8} prohibited",
    ),
    ("no-reproduction", "interdite", "reproduction (?:[^ ]+ ){0,4}interdite"),
    ("no-reproduction", "prohibida", "prohibida (?:su|la) reproducci[óo]n"),
    ("no-reproduction", "nachdruck", "nachdruck (?:[^ ]+ ){0,3}(?:verboten|nur mit)"),
    (
        "no-data-mining",
        "mining",
        "(?:including those|not be used) for text and data mining",
    ),
    (
        "no-model-training",
        "intelligence",
        "not be used (?:to train|for training) artificial intelligence",
    ),
    (
        "non-commercial",
        "commercial",
        "for (?:personal )?non commercial (?:use|purposes) only|not for commercial use",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("education-only", "educational", "for educational use only"),
    ("editorial-only", "editorial", "editorial use only"),
    ("evaluation-only", "evaluation", "for evaluation (?:use|purposes) only"),
    ("internal-only", "internal", "for internal use only"),
    (
        "no-redistribution",
        "redistribution",
        "not for redistribution|redistribution is (?:prohibited|not permitted)",
    ),
    ("proprietary", "sold", "is licensed (?:and )?not sold"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "public-domain",
        "domain",
        "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|sont) dans le domaine public"),
    (
        "public-domain",
        "dominio",
        "(?:est[áa]n?|se encuentran?) en (?:el )?dominio p[úu]blico",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "no-known-restrictions",
        "restrictions",
        "no known (?:copyright restrictions|restrictions on publication)",
    ),
]

# GNU licences: abbreviation, keyword and pattern of the full name, versions.
_GNU = [
    ("gpl", "general", f"(?:gnu )?general public {_LICENSE}", "1.0 2.0 3.0"),
    (
        "lgpl",
        "general",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
        "2.0 2.1 3.0",
    ),
    ("agpl", "affero", f"(?:gnu )?affero general public {_LICENSE}", "1.0 3.0"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}", "1.1 1.2 1.3"),
]
_PUBLISHED_BY = "(?: as published by the free software foundation(?: either)?)?"

# Creative Commons: the terms after "by", and their long forms in English, German, French and Spanish.
_CC_TERMS = ["", "sa", "nd", "nc", "nc sa", "nc nd"]
_CC_BY = ["attribution", "namensnennung", "paternité", "atribución", "reconocimiento"]
_CC_WORDS = {
    "nc": "(?:non ?commercial|nicht ?kommerziell|keine kommerzielle nutzung|pas d[ ’]utilisation commerciale"
    "|no ?comercial)",
    "sa": "(?:share ?alike|weitergabe unter gleichen bedingungen|partage dans les m[êe]mes conditions"
    "|compartir ?igual)",
    "nd": "(?:no ?deriv(?:s|atives|ative works)|keine ?bearbeitung(?:en)?|pas de modifications?"
    "|sin ?(?:obras? ?)?derivadas?)",
}
_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"


def _version_suffix_and_pattern(number: str) -> tuple[str, str]:
    """Return the label suffix and regex for a version. A minor version of zero, as in ``2.0``, is optional."""
    major, minor = number.split(".")
    return (major, f"{major}(?: 0)?") if minor == "0" else (number, f"{major} {minor}")


def _build_versioned_signatures(
    label: str, keyword: str, pattern: str, versions: str
) -> list[Signature]:
    return [Signature(label, NAME, keyword, pattern)] + [
        Signature(
            f"{label}-{suffix}",
            VERSION,
            keyword,
            f"(?:{pattern}) {_VERSION_PREFIX}{version_pattern}",
        )
        for suffix, version_pattern in map(
            _version_suffix_and_pattern, versions.split()
        )
    ]


def _build_gnu_signatures(
    short_name: str, keyword: str, name_pattern: str, versions: str
) -> list[Signature]:
    rules = [
        Signature(short_name, NAME, keyword, name_pattern),
        Signature(
            short_name,
            NAME,
            short_name,
            f"(?:gnu|under the) {short_name}|{short_name} {_LICENSE}d?",
        ),
    ]
    for suffix, version_pattern in map(_version_suffix_and_pattern, versions.split()):
        variants = [
            (
                keyword,
                f"{name_pattern}(?: {short_name})?{_PUBLISHED_BY} {_VERSION_PREFIX}{version_pattern}",
            ),
            (short_name, f"(?:gnu )?{short_name} {_VERSION_PREFIX}{version_pattern}"),
            (f"{short_name}v{suffix[0]}", f"{short_name}v{version_pattern}"),
        ]
        for variant_keyword, pattern in variants:
            rules.append(
                Signature(f"{short_name}-{suffix}", VERSION, variant_keyword, pattern)
            )
            rules.append(
                Signature(
                    f"{short_name}-{suffix}-or-later",
                    QUALIFIED,
                    variant_keyword,
                    f"{pattern} {_OR_LATER}",
                )
            )
    return rules


def _build_cc_signatures(terms: list[str]) -> list[Signature]:
    label = "-".join(["cc", "by", *terms])
    short_form = " ".join(["by", *terms])
    long_form = "".join(f" {_CC_WORDS[term]}" for term in terms)
    variants = [
        ("cc", f"cc {short_form}"),
        *[
            (attribution, f"creative commons {attribution}{long_form}(?: {_LICENSE})?")
            for attribution in _CC_BY
        ],
        ("creativecommons", f"creativecommons org licenses {short_form}"),
    ]
    return [
        rule
        for keyword, pattern in variants
        for rule in _build_versioned_signatures(label, keyword, pattern, _CC_VERSIONS)
    ]


SIGNATURES = (
    *PINNED_SIGNATURES,
    *[
        Signature(label, TEXT, keyword, pattern)
        for label, keyword, pattern in _LICENSE_TEXTS
    ],
    *[
        Signature(label, QUALIFIED, keyword, pattern)
        for label, keyword, pattern in _QUALIFIED_NAMES
    ],
    *[rule for entry in _GNU for rule in _build_gnu_signatures(*entry)],
    *[rule for terms in _CC_TERMS for rule in _build_cc_signatures(terms.split())],
    *[rule for entry in _LICENSE_NAMES for rule in _build_versioned_signatures(*entry)],
    *[
        Signature(label, STATEMENT, keyword, pattern)
        for label, keyword, pattern in _STATEMENTS
    ],
)
