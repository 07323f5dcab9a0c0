"""Phrases and standard notices by which licences are recognised."""

# Label of each phrase that settles a licence by itself.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label and wording of the notices that projects put into their files.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    (
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
        " and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute,"
        " execute, and transmit the Software",
    ),
    ("cc0", "Licensed under CC0 1.0 Universal"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ),
    (
        "lgpl",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely",
    ),
]

# Each Creative Commons licence by its short name and by its full name, which older versions spell differently.
for _label, *_names in [
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike", "Attribution-Share Alike"),
    ("cc-by-nd", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
]:
    NOTICES.append((_label, f"Licensed under {_label.replace('-', ' ')} 4.0"))
    NOTICES += [(_label, f"This work is licensed under a Creative Commons {name} 4.0 International License") for name in _names]
