"""The usual wording by which texts state their licence.

Each notice is a label, the standard wording, and the key phrases without which
the wording would mean another licence or version.
"""

# General Public License family: one wording, differing in name and version.
GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
GNU_LICENSES = [
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
]

# Creative Commons 4.0 licences: label, short name, full name.
CC_LICENSES = [
    ("cc-by-4.0", "CC BY 4.0", "Attribution 4.0"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0", "Attribution-ShareAlike 4.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0", "Attribution-NonCommercial 4.0"),
    ("cc-by-nd-4.0", "CC BY-ND 4.0", "Attribution-NoDerivatives 4.0"),
    ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    ("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0", "Attribution-NonCommercial-NoDerivatives 4.0"),
]

NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["Apache License, Version 2.0"]),
    (
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied.",
        ["except in compliance with the License", "LICENSE-2.0"],
    ),
    ("mit", "released under the MIT License", ["MIT License"]),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        ["free of charge, to any person obtaining a copy"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ["with or without fee is hereby granted"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ["source and binary forms"],
    ),
    (
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        ["endorse or promote products derived from this software"],
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ["Mozilla Public License, v. 2.0"]),
    (
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
        ["Eclipse Public License 2.0"],
    ),
    (
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0.",
        ["Boost Software License, Version 1.0"],
    ),
    (
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
        "be held liable for any damages arising from the use of this software.",
        ["In no event will the authors be held liable"],
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ["free and unencumbered software"],
    ),
    ("gpl-2.0", "licensed under the GNU General Public License version 2", ["GNU General Public License version 2"]),
    ("gpl-3.0", "licensed under the GNU General Public License version 3", ["GNU General Public License version 3"]),
]
NOTICES += [
    (label, GNU_NOTICE.format(name=name, version=version), [name, f"version {version} of the License"])
    for label, name, version in GNU_LICENSES
]
NOTICES += [(label, f"licensed under {short}", [short]) for label, short, _ in CC_LICENSES]
NOTICES += [
    (label, f"This work is licensed under a Creative Commons {name} International License", [f"Creative Commons {name}"])
    for label, _, name in CC_LICENSES
]
